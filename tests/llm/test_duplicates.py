import collections
import random

import numpy as np

from corpus_pipeline import drop_near_duplicates
from eventide.llm.embedding_duplicates import embedding_duplicates
from eventide.llm.graphs import connected_components
from eventide.llm.near_duplicates import near_duplicates, similar


def classes(links, ids):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def share_in_order(a, b):
    """Words that two lists have in the same order, over those of the longer; row by row."""
    codes = {w: i for i, w in enumerate({*a, *b})}
    other = np.array([codes[w] for w in b])
    best = np.zeros(len(b) + 1, int)
    for word in a:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + (other == codes[word])))
    return best[-1] / max(len(a), len(b))


def test_components_match_plain_merging(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(400 + i, 401 + i) for i in range(40)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = classes(links, {x for link in links for x in link})
    assert found == {i: wanted[i] for i in found}
    assert {i for a, b in links if a != b for i in (a, b)} == set(found)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(40, 200))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0], None, None, "", "", "one two", "one two", "one  two", "x " * 300, "x " * 290]
    rows = [(1000 - i, t, i) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept int")).collect()}
    parts = [(t or "").split() for t in texts]
    links = [
        (rows[i][0], rows[j][0]) for i in range(len(texts)) for j in range(i)
        if texts[i] is not None and (texts[i] == texts[j] or (len(parts[i]) and len(parts[j]) and share_in_order(parts[i], parts[j]) >= 0.8))
    ]
    wanted = classes(links, [r[0] for r in rows])
    assert {i: r.class_id for i, r in found.items()} == wanted
    assert all(r.kept == (r.class_id == i) for i, r in found.items())


def test_near_copies_among_documents_are_found(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    words = {r.doc_id: r.text.split() for r in docs.collect() if r.text}
    counts = {i: collections.Counter(w) for i, w in words.items()}
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    near, ids = [], sorted((i for i in words if len(words[i]) >= 20), key=lambda i: len(words[i]))
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            if len(words[i]) < 0.9 * len(words[j]):
                break
            if words[i] != words[j] and sum((counts[i] & counts[j]).values()) >= 0.9 * len(words[j]) and share_in_order(words[i], words[j]) >= 0.9:
                near.append((i, j))
    assert len(near) > 50
    assert sum(found[i] == found[j] for i, j in near) >= 0.9 * len(near)

    members = collections.defaultdict(list)
    for i, c in found.items():
        members[c].append(i)
    for group in members.values():
        for i in group if len(group) > 1 else []:
            assert any(words.get(i) == words.get(j) or share_in_order(words[i], words[j]) >= 0.8 for j in group if j != i)


def test_similarity_matches_a_plain_alignment():
    rng = random.Random(8)
    for _ in range(400):
        a = [rng.randrange(rng.choice((3, 40))) for _ in range(rng.randint(1, 60))]
        b = [x for x in a if rng.random() > 0.12]
        for _ in range(rng.randint(0, 6)):
            b.insert(rng.randint(0, len(b)), rng.randrange(40))
        assert not b or similar(a, b) == (share_in_order(a, b) >= 0.8)
    assert not similar([*range(100)], [*range(50, 100), *range(50)])


def test_repeated_ids_are_one_document(spark):
    long = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(1, other), (2, other), (5, long), (5, long), (5, None), (3, "a " + other), (3, long), (9, None), (9, None), (None, long), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, True), (2, 1, False), (3, 1, False), (5, 5, True), (9, 9, True)]
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 5, 9]
    assert {r.doc_id: r.text for r in kept}[5] == long


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_embedding_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = (centres[rng.integers(0, 30, 400)] + rng.normal(scale=0.15, size=(400, 16))).astype(np.float32)
    rows[7] = rows[3]
    data = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    data += [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embedding_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    links = [(int(i), int(j)) for i, j in np.argwhere(linked)] + [(1006, 1007)]
    wanted = classes(links, found)
    assert [found[i].n_links for i in range(400)] == linked.sum(axis=1).tolist()
    assert {i: r.component_id for i, r in found.items()} == wanted
    assert [found[1000 + i].n_links for i in range(8)] == [0] * 6 + [1, 1]
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
