from clickflow.session import DEFAULTS, configure


def test_configure_sets_defaults_and_overrides():
    class Recorder:
        def __init__(self):
            self.settings = {}

        def config(self, key, value):
            self.settings[key] = value
            return self

    got = configure(Recorder(), spark_sql_shuffle_partitions="400").settings
    assert got["spark.sql.shuffle.partitions"] == "400"
    assert all(got[k] == v for k, v in DEFAULTS.items())
