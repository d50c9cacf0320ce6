import os
import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(scope="session")
def small_sample_dir():
    """Sample of 200 documents, small enough for brute-force reference implementations."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch):
    """Fail if a pickled task references lendmill outside ``lendmill.llm``, the only part shipped to executors."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, value):
        payload = original_dumps(serializer, value)
        assert not re.search(rb"lendmill\.(?!llm)[a-z]", payload)
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
