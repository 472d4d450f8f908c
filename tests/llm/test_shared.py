"""Where intermediate tables go."""

import os

import pytest

from spendplan.llm.shared import local_folder


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host", "local-cluster[3,2,1000]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        local_folder(master)


@pytest.mark.parametrize("master", ["local", "local[*]", "local[8]"])
def test_a_single_machine_uses_its_own(master):
    assert os.path.isdir(local_folder(master))
