import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.bpe_codec import decode, encode, load_codec, load_texts
from eventide.llm.jobs import WORD_VOCABULARY, encoded_documents, read_vocabulary


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_vocabulary(WORD_VOCABULARY))


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)


def decoded(packed):
    return load_texts(read_vocabulary(WORD_VOCABULARY)).decode(pa.array(packed, pa.binary())).to_pylist()


def test_matches_the_library_on_odd_texts(library):
    codec, rng = load_codec(read_vocabulary(WORD_VOCABULARY)), random.Random(5)
    # Made-up texts: special strings, combining marks, control characters, long runs, few letters.
    texts = ["", " \n\t ", "<|endoftext|>", "x<|endoftext|>y <|startoftext|>", "İstanbul ΣΑΣ ß", "é ́x", "a\x1cb\x0bc d",
             "DON'T 's 'll", "ab12 5½Ⅷ", "中文 한국어", "ab" * 20_000, "=" * 3000]
    texts += ["".join(rng.choice("aabn") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    texts += ["".join(chr(rng.randint(1, 0xD7FF)) for _ in range(30)) for _ in range(500)]
    for text in texts:
        ids = codec.encode(text)
        assert (ids, decoded([ids])[0]) == expected(library, text), text[:60]
    packed = list(map(codec.encode, texts))
    assert decoded(packed) == [expected(library, text)[1] for text in texts]


def test_every_pair_of_neighbours_is_judged_like_a_merge(library):
    codec, rng = load_codec(read_vocabulary(WORD_VOCABULARY)), random.Random(6)
    ids = library.get_vocab()
    inner = [t for t in ids if t.isascii() and t.isalpha() and t.islower()]
    for left, right in zip(rng.choices(inner, k=3000), rng.choices(inner, k=3000)):
        if f"{right}</w>" in ids:
            pair = [ids[left], ids[f"{right}</w>"]]
            assert codec.stay_apart(*pair) == (library.encode(left + right, add_special_tokens=False).ids == pair)


def test_documents_match_the_library(spark, data_root, library):
    root = os.path.join(data_root, "odd")
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for doc_id, text in texts:
        ids, decoded = expected(library, text)
        want.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, encoded_documents(spark, root).collect()), key=str) == sorted(want, key=str)


def test_nulls_and_empty_tables(spark):
    vocabulary = read_vocabulary(WORD_VOCABULARY)
    docs = spark.createDataFrame([(1, None, 7), (1, "", None), (None, "a b", 7)], "id long, text string, ids int")
    packed = docs.select("*", encode(docs, vocabulary).alias("packed"))
    rows = packed.select("id", "packed", decode(spark, F.col("packed"), vocabulary).alias("back")).collect()
    assert [(r.packed == b"", r.back) for r in rows] == [(True, ""), (True, ""), (False, "a</w> b</w>")]
    assert packed.limit(0).count() == 0
    assert spark.range(1).select(decode(spark, F.lit(None).cast("binary"), vocabulary)).first()[0] == ""
