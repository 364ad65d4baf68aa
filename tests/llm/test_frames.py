"""Tests for joining lookup tables to documents. All texts are synthetic."""

import pytest
from pyspark.sql.functions import col

from brandwise.llm.frames import LookupTable
from tests.llm.support import assert_passed_through, with_clashing_columns
from tests.support import collect_rows, count_shuffled_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_unmatched_documents_are_not_shuffled(spark, tight_limits, how):
    docs = with_clashing_columns(
        spark.range(10_000).selectExpr("int(id) doc_id", "'text ' || id text")
    )
    lookup = LookupTable(
        spark.range(0, 10_000, 100).select(col("id").alias("doc_id"), "id"), "decisions"
    )
    joined_df = lookup.joined_to_texts(docs, how=how)
    assert (
        count_shuffled_rows(joined_df)
        < 1000
        < count_shuffled_rows(lookup.joined_to(docs, "doc_id", how))
    )
    assert collect_rows(joined_df) == collect_rows(
        docs.join(lookup.rows, "doc_id", how)
    )
    assert_passed_through(joined_df)
