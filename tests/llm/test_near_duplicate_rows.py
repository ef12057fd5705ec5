"""Near duplicates among rows that share an id or have none."""

from __future__ import annotations

from crmflow.llm import shingle_join


def test_rows_without_an_id_are_told_apart(spark):
    # Made up for the test: numbered words, of which near copies differ in the last one.
    text = lambda name, end="": " ".join(f"{name}{i}" for i in range(60)) + end
    rows = [
        (1, text("a")), (None, text("a", " x")), (None, text("b")), (None, text("c")),
        (None, text("d")), (None, text("d", " x")), (2, text("e")), (3, text("e", " x")), (3, text("f")),
    ]
    kept = shingle_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (0, "c"), (0, "d"), (1, "a"), (2, "e"), (3, "f")]
