"""Tests for saving and loading a synthetic random forest."""

import numpy as np
import pyarrow as pa

from tillwise.operators.forest import Forest


def test_forest_round_trips_without_embedding_nodes_in_query_plan(
    spark, tmp_path, written_plans
):
    columns = {
        "tree": [0, 1],
        "features": [np.array([1, -1, -1], np.int32), np.array([-1], np.int32)],
        "values": [[0.25, 0.0, 1.0], [0.5]],
        "gains": [[0.0, 3.0], [0.0, 0.0]],
    }
    trees = pa.table(columns)
    path = str(tmp_path / "forest")
    Forest(spark, trees).save(path)
    assert Forest.load(path).trees.to_pylist() == trees.to_pylist()
    assert written_plans and not any(
        "LocalTableScan" in plan for plan in written_plans.values()
    )
