"""Utilities for running vectorized kernels over size-limited batches of whole texts."""

from __future__ import annotations

import gc
import io
import os
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextvars import Context
from functools import cached_property, wraps
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from branchcast.errors import SettingsError
from branchcast.sources.files import SharedPath
from branchcast.sources.scratch import scratch_folder

BATCH_BYTES = 1 << 20
ARROW_BATCH_BYTES = 8 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Model = TypeVar("Model")

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()
_model_cache: dict[tuple, tuple[int | None, Any]] = {}


def kept_for_stage(factory: Callable[..., Model]) -> Callable[..., Model]:
    """Cache a model per process, evicting models from earlier stages before building a new one.

    Python workers are reused across stages and would otherwise retain every model in a pipeline.
    """

    @wraps(factory)
    def get_model(*args: object) -> Model:
        task_context = TaskContext.get()
        cache_key = (factory, *args)
        stage_id = task_context and task_context.stageId()
        _, model = _model_cache.get(cache_key, (None, None))
        if model is None:
            for stale_key in [
                key
                for key, (last_stage_id, _) in list(_model_cache.items())
                if last_stage_id != stage_id
            ]:
                del _model_cache[stale_key]
            gc.collect()
            model = factory(*args)
        _model_cache[cache_key] = stage_id, model
        return model

    return get_model


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it without installing it.

    Also set a low Arrow batch size limit unless the session already has one, because each task
    holds several copies of a batch off-heap.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        # Write outside any scratch scope, since executors that start later also fetch the archive.
        archive_dir = SharedPath(spark, Context().run(scratch_folder, spark))
        archive_dir.publish("branchcast-tasks.zip", zip_buffer.getvalue())
        sc.addPyFile(str(archive_dir / "branchcast-tasks.zip"))
        _shipped_app_ids.add(sc.applicationId)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file on every node, by default under ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(
            f"name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def read_uint64_windows(data: bytes) -> np.ndarray:
    """Read a uint64 at each byte offset, padding the end with 0xFF, which never occurs in UTF-8."""
    return np.ndarray(len(data) + 1, "<u8", data + b"\xff" * 8, strides=(1,))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class TextBatch:
    """A batch of non-null texts stored contiguously, accessible as bytes or code points."""

    def __init__(self, texts: pa.Array | Sequence[str]) -> None:
        is_arrow = isinstance(texts, pa.Array)
        self.array = (
            texts.cast(pa.large_string())
            if is_arrow
            else pa.array(texts, "large_string")
        )
        _, offsets_buffer, data_buffer = self.array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(self) + 1, 8 * self.array.offset
        )
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.byte_offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.array)

    @cached_property
    def joined(self) -> str:
        """All texts concatenated into one string."""
        return str(self.data, "utf-8")

    @cached_property
    def points(self) -> np.ndarray:
        """The code points of all texts."""
        return np.frombuffer(self.joined.encode("utf-32-le"), "<i4")

    @cached_property
    def point_offsets(self) -> np.ndarray:
        """The start offset of each text in ``points``, followed by the final end offset."""
        return sizes_to_offsets(pc.utf8_length(self.array).to_numpy())

    @cached_property
    def point_bytes(self) -> np.ndarray:
        """The byte offset of each code point in ``data``, followed by the final end offset."""
        return np.flatnonzero(np.append((self.data & 0xC0) != 0x80, True))


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return row slices of about ``batch_bytes`` each. Longer texts are never split."""
    start_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(start_offsets // batch_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def apply_text_kernel(
    kernel: Callable[..., Sequence],
    schema_ddl: str,
    text: Column | str,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``kernel(TextBatch, *extra_cols)`` as an Arrow UDF and return a struct column.

    The kernel must return one array per field in ``schema_ddl``.
    """
    prepare_workers(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def run_kernel(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_by_bytes(columns[0], batch_bytes):
            texts, *extra_arrays = (column[row_slice] for column in columns)
            results = zip(
                kernel(TextBatch(texts), *extra_arrays), arrow_fields, strict=True
            )
            arrays = [pa.array(values, field.type) for values, field in results]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    return arrow_udf(run_kernel, schema)(sanitize_text(text), *extra_cols)
