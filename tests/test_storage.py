"""Where jobs write: the session's checkpoint folder, else its warehouse folder."""

from tickwright.storage import job_folder, storage_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, checkpoint):
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint


class _Session:
    """A stand-in exposing only what the storage helpers read."""

    def __init__(self, conf, checkpoint=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(checkpoint)


def test_checkpoint_setting_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/ck/", "spark.sql.warehouse.dir": "/wh"})
    assert storage_root(s) == "hdfs://nn/shared/ck"


def test_context_checkpoint_then_warehouse():
    assert storage_root(_Session({"spark.sql.warehouse.dir": "/wh"}, "file:/ck/abc")) == "file:/ck/abc"
    assert storage_root(_Session({"spark.sql.warehouse.dir": "s3a://bucket/wh"})) == "s3a://bucket/wh"


def test_each_run_gets_its_own_folder():
    s = _Session({"spark.sql.warehouse.dir": "/wh"})
    a, b = job_folder(s, "job"), job_folder(s, "job")
    assert a != b and a.startswith("/wh/tickwright/job/")
    assert job_folder(s, "job", "fixed") == "/wh/tickwright/job/fixed"
