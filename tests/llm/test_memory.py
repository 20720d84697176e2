import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tests.llm.samples import create_df, generate_prose
from watchmart.llm import latent_space
from watchmart.llm.prefix_signatures import COUNTER_BITS, frequency_levels
from watchmart.llm.tasks import sum_vectors


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sum_vectors_collects_large_result_in_small_arrow_partitions(
    spark, monkeypatch
):
    input_df = spark.range(1, 7, numPartitions=3)
    vector_size = 1 << COUNTER_BITS
    partition_sizes = []
    original_to_arrow = type(input_df).toArrow

    def accumulate_batches(total, batches):
        for batch in batches:
            total += np.arange(vector_size) % 1009 * batch["id"].to_numpy().sum()

    def to_arrow_spy(df):
        sizes_df = df.groupBy(spark_partition_id()).agg(
            F.sum(length("cells")).alias("bytes")
        )
        partition_sizes.extend(original_to_arrow(sizes_df)["bytes"].to_pylist())
        return original_to_arrow(df)

    monkeypatch.setattr(type(input_df), "toArrow", to_arrow_spy)
    monkeypatch.setattr(
        type(input_df),
        "collect",
        lambda _df: pytest.fail("the JVM would hold and pickle all of it"),
    )
    assert np.array_equal(
        sum_vectors(input_df, accumulate_batches, vector_size, np.float32),
        np.arange(vector_size) % 1009 * 21,
    )
    assert sum(partition_sizes) == 4 * vector_size and max(partition_sizes) < 1 << 20


def test_frequency_levels_avoids_full_copies_of_counters():
    counts = (
        np.random.default_rng(0)
        .integers(3, 5000, size=1 << COUNTER_BITS)
        .astype(np.float32)
    )
    levels, peak_bytes = measure_peak_memory(lambda: frequency_levels(counts))
    assert np.array_equal(levels, (1024 * np.log2(counts - 2)).astype(np.uint16))
    assert peak_bytes < 1.5 * counts.nbytes


def test_svd_avoids_allocating_full_float64_matrix(spark, rng):
    corpus_df = create_df(
        spark, [(doc_id, generate_prose(rng, 40)) for doc_id in range(5)]
    )
    weights = spark.sparkContext.broadcast(latent_space.compute_term_weights(corpus_df))
    passages_df = spark.createDataFrame([], "cells binary, scale float")
    rank = 160
    (singular_values, _), peak_bytes = measure_peak_memory(
        lambda: latent_space.randomised_svd(
            passages_df, weights, rank, corpus=corpus_df
        )
    )
    assert np.square(singular_values).sum() == pytest.approx(1, rel=0.01)
    assert peak_bytes < 4.5 * np.float32().nbytes * latent_space.N_COLUMNS * (
        rank + latent_space.OVERSAMPLING
    )
