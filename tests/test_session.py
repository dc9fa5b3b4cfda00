"""The shared folder on a cluster that names none."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tablelens.session import shared_dir


def test_a_cluster_must_name_its_shared_folder():
    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="spark://host:7077"))  # made up: no such cluster
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
