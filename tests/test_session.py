import pytest

from eventide.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """Stands in for a session on a cluster master, which a local test cannot start."""

    def __init__(self, master, conf=(), checkpoint_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master, checkpoint_dir)


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))


def test_configured_shared_folder_is_used_and_registered():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert checkpoint_root(session) == "hdfs://nn/shared/ckpt"
    assert session.sparkContext.dir == "hdfs://nn/shared/ckpt/"


def test_local_session_gets_a_private_folder_once():
    session = _Session("local[2]")
    first = checkpoint_root(session)
    assert checkpoint_root(session) == first
    assert session.sparkContext.dir == first


def test_shuffle_partitions_follow_the_expected_shuffle_size():
    from eventide.session import ADVISORY_PARTITION_BYTES, shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(1_000 * ADVISORY_PARTITION_BYTES + 1) == 1_001
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100_000


def test_materialize_keeps_rows_and_cuts_lineage(spark, tmp_path, capsys):
    from pyspark.sql import functions as F

    from eventide.session import materialize
    source = tmp_path / "rows"
    spark.range(50).withColumn("g", F.col("id") % 3).write.parquet(str(source))
    derived = spark.read.parquet(str(source)).groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    stored = materialize(derived)
    assert sorted(tuple(r) for r in stored.collect()) == [(0, 17), (1, 17), (2, 16)]
    capsys.readouterr()
    stored.explain()
    plan = capsys.readouterr().out
    assert "ExistingRDD" in plan and "FileScan" not in plan and "HashAggregate" not in plan
