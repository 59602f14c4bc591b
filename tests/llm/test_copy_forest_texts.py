"""Only texts that are compared cross a shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from railhouse.llm.copy_forest import _among


def test_texts_outside_every_block_are_left_out_without_a_shuffle(spark, capsys):
    named = F.when(F.col("id") % 50 != 0, F.col("id"))
    texts = spark.range(20_000).select(named.alias("doc_id"), F.xxhash64("id").alias("text_id"), F.lit("a").alias("text"))
    members = texts.filter("text_id % 40 = 0").drop("text")
    count = members.count()
    found = _among(texts, members, count)
    assert members.exceptAll(found.drop("text")).count() == 0
    assert found.count() < count + 20_000 * 0.1
    assert _among(texts, members.limit(0), 0).count() == 0
    capsys.readouterr()
    found.explain()
    # The only shuffle is that of the members' marks.
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
