import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import token_alignment as alignment
from eventide.llm.bpe_codec import letters_of_bytes
from eventide.llm.jobs import PIECE_MODEL, VOCABULARY, aligned_documents, read_vocabulary


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return read_vocabulary(VOCABULARY), file.read()


def plain_alignment(files, texts):
    """One text and one pair of tokens at a time, with the libraries' own tokens."""
    library = Tokenizer.from_str(files[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    letters = {letter: b for b, letter in enumerate(letters_of_bytes())}
    found, documents = [], collections.Counter()
    for text in texts:
        whole = f" {text}".encode()
        a = [(i, bytes(letters[c] for c in library.id_to_token(i)))
             for i in (library.encode(f" {text}", add_special_tokens=False).ids if text else [])]
        b = [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else
              pieces.id_to_piece(i).replace("▁", " ").encode()) for i in (pieces.encode(text) if text else [])]
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        groups, a_end, b_end, left, right, b_rest = [], 0, 0, [], [], iter(b)
        for i, x in a:
            left.append(i)
            a_end += len(x)
            while b_end < a_end:
                j, y = next(b_rest)
                right.append(j)
                b_end += len(y)
            if a_end == b_end:
                groups.append((left, right))
                left, right = [], []
        links = [(i, j) for left, right in groups for i in left for j in right]
        documents.update(set(links))
        found.append((len(a), len(b), groups, links))
    best = collections.defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    for n_a, n_b, groups, links in found:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (n_a, n_b, len(groups), len(links), sum(documents[x] == best[x[0]] for x in links),
               sum(documents[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if groups else "")


# Made-up texts: nothing, white space, special strings, runs that the vocabularies cut at different places.
ODD_TEXTS = [None, "", " ", "a", "a  b\n\n\tc", "<|endoftext|> </s> <0x41>", "é 中文 \U0001f600", "=" * 700, "ab" * 900, "a\0b", "a b " * 700]


def test_matches_a_plain_alignment(spark, files, data_root):
    root = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = [(r.doc_id, *x) for r, x in zip(rows, plain_alignment(files, [r.text for r in rows]))]
    assert sorted(map(tuple, aligned_documents(spark, root).collect()), key=str) == sorted(want, key=str)


def test_odd_texts_repeated_ids_and_other_columns(spark, files):
    rows = [(None if i == 3 else i % 9, text, i) for i, text in enumerate(ODD_TEXTS + ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "block long, words string, place int").repartition(3)
    want = [(i, *x) for (i, _, _), x in zip(rows, plain_alignment(files, ODD_TEXTS + ODD_TEXTS))]
    found = alignment.token_alignment(docs, *files, id_col="block", text_col="words")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert alignment.token_alignment(docs.limit(0), *files, id_col="block", text_col="words").count() == 0


def test_packed_sets_come_back():
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.choice(100_000, n, replace=False)) for n in (1, 5, 2000, 1, 70_000)] + [np.array([0]), np.array([99_999])]
    starts = np.cumsum([0, *map(len, sets[:-1])])
    packed = alignment.pack_sets(starts, np.concatenate(sets))
    for part, first in ((packed, 0), (packed[2:5], 2)):
        rows, places = alignment.unpack_sets(part)
        assert all((places[rows == i] == sets[first + i]).all() for i in range(len(part)))
        assert len(rows) == sum(map(len, sets[first:first + len(part)]))
