"""The search index over text files, against plain loops."""

import os
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from eventide.plans import text_search
from eventide.session import work_dir


def plain_terms(line: str) -> list[str]:
    text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", line).casefold())
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split(" ")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_matches_plain_loops(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    lines = defaultdict(list)
    for row in pd.read_parquet(f"{root}/text_lines.parquet").itertuples():
        for term in filter(None, plain_terms(row.line)):
            lines[term, row.file_name].append(row.line_no)
    files = defaultdict(int)
    for term, _ in lines:
        files[term] += 1
    want = {key: (len(at), sorted(set(at)), files[key[0]]) for key, at in lines.items()}
    got = text_search.text_search_index(spark, root).collect()
    assert len(got) == len(want)
    assert {(r.term, r.file_name): (r.n, r.lines, r.n_files) for r in got} == want


def test_words_are_found_however_written(spark):
    # Made-up lines with full-width letters, a ligature, a combining accent and a null.
    lines = [("a", 1, "Die STRASSE, die straße"), ("a", 2, "ｓｔｒａｓｓｅ_x"), ("b", 1, "café ﬁn Who's"), ("b", 2, " -- "), ("b", 3, None)]
    folder = work_dir(spark, "search")
    text_search.write_index(text_search.index_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string")), folder)

    def found(word):
        return [(r.file_name, r.n, r.lines, r.n_files) for r in text_search.look_up(spark, folder, word).collect()]

    assert found("Straße") == [("a", 3, [1, 2], 1)]
    assert found("CAFÉ") == found("fin") == found("who") == found("S") == [("b", 1, [1], 1)]
    assert found("die") == [("a", 2, [1], 1)]
    assert found("--") == []
    plan = text_search.look_up(spark, folder, "die")._jdf.queryExecution().toString()
    assert "EqualTo(term,die)" in plan and "PartitionFilters: [isnotnull(shard" in plan
