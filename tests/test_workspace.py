from types import SimpleNamespace

import pytest

from watchmart import folders, workspace


def test_intermediate_tables_are_written_to_configured_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        workspace.get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_in_parallel_preserves_order_and_propagates_local_properties(spark):
    spark.sparkContext.setLocalProperty("owner", "tests")
    results = workspace.run_in_parallel(
        spark, lambda n: (n, spark.sparkContext.getLocalProperty("owner")), range(20)
    )
    assert results == [(n, "tests") for n in range(20)]


def test_materialized_decorator_cleans_up_intermediate_tables(spark):
    intermediate_dfs = []

    @workspace.materialized
    def build_union():
        intermediate_dfs.extend(
            workspace.materialize_all(first=spark.range(3), second=spark.range(3))
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert build_union().count() == 6
    assert not [
        path
        for df in intermediate_dfs
        for path in df.inputFiles()
        if folders.exists(spark, path)
    ]
