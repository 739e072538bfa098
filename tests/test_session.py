"""Where intermediate tables go.  The sessions are stand-ins with made-up settings."""

from types import SimpleNamespace

import pytest

from textloom.session import shared_dir


def session(master, **conf):
    settings = {f"spark.{name.replace('_', '.')}": value for name, value in conf.items()}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, *default: settings.get(name, *default)))


def test_tables_go_where_all_executors_can_read_them():
    assert shared_dir(session("yarn", checkpoint_dir="hdfs://store/tmp/", sql_warehouse_dir="file:/home/me")) == "hdfs://store/tmp"
    assert shared_dir(session("yarn", sql_warehouse_dir="hdfs://store/tables/")) == "hdfs://store/tables/_textloom"
    assert shared_dir(session("local[4]", sql_warehouse_dir="file:/home/me")) == "file:/home/me/_textloom"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session("yarn", sql_warehouse_dir="file:/home/me"))
