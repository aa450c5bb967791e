"""The corpus pipeline and clashing column names, on small documents made up here."""

import random
from headline_lake.llm import line_dedup, mixing, url_filter
from tests.llm.test_documents import prose

INTERNAL = ["place", "goal", "_source", "_order", "_slice", "_use", "_id", "_hash", "_dropped", "_url", "size", "id"]


def test_extra_columns_keep_names_and_values(spark):
    rows = [(i, f"{prose(i)}\nshared line", f"s{i % 2}", f"http://site{i}.net/es/", *[str(i)] * len(INTERNAL)) for i in range(8)]
    schema = "doc_id long, text string, source string, url string, " + ", ".join(f"{c} string" for c in INTERNAL)
    docs = spark.createDataFrame(rows, schema)
    rules = [url_filter.Rule("net", "/es/", False)]
    for result, replaced in (
        (line_dedup.drop_repeated_lines(docs), set()),
        (mixing.training_order(docs), set()),
        (mixing.mix_sources(docs), {"size"}),
        (url_filter.judge_urls(docs, rules), set()),
    ):
        found = result.collect()
        assert {r.doc_id for r in found} == set(range(8))
        assert set(docs.columns) <= set(result.columns)
        assert all(r[c] == str(r.doc_id) for r in found for c in INTERNAL if c not in replaced)
