"""Tests that results are recomputed identically after shuffle output and cached data are lost."""

from martwright.llm.near_dedup import find_near_duplicate_groups
from martwright.llm.packing import pack_documents
from martwright.llm.suffix_dedup import strip_repeated_passages
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text
from tests.tables import tuples


def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, tokenizer):
    docs_df = make_documents_df(
        *[(n, replace_random_words(generate_text(n % 7, 80), n, 1)) for n in range(30)]
    ).repartition(5)
    result_dfs = [
        find_near_duplicate_groups(docs_df),
        strip_repeated_passages(docs_df),
        pack_documents(docs_df, tokenizer, 1, 64),
    ]
    expected = list(map(tuples, result_dfs))
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert list(map(tuples, result_dfs)) == expected
