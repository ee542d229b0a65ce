import io
from pathlib import Path
from types import FunctionType

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer


class _ImportGuard(cloudpickle.Pickler):
    def reducer_override(self, obj):
        module = obj.__module__ or "" if isinstance(obj, (type, FunctionType)) else ""
        assert module.startswith("tuneloom.llm") or not module.startswith(
            "tuneloom"
        ), f"A task would import {module}."
        return super().reducer_override(obj)


@pytest.fixture(scope="package", autouse=True)
def tasks_need_no_package():
    """Fail if a serialized task would import the library. Local workers can import it, which would hide the problem."""
    original_dumps = CloudPickleSerializer.dumps

    def guarded_dumps(serializer, obj):
        _ImportGuard(io.BytesIO()).dump(obj)
        return original_dumps(serializer, obj)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", guarded_dumps)
        yield


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tables_dir(sample_dir):
    return Path(sample_dir).parent
