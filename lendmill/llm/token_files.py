"""Binary files of token ids that support random access to documents without an explicit offset table.

A token directory contains the data files, ordered by name, and a Parquet ``manifest`` that lists them. Tasks write
to unique file names and Spark commits the manifest, so files from failed task attempts are never listed.
File layout (all little-endian):

- the concatenated token ids of all documents, from byte 0, as two bytes each if the vocabulary fits, otherwise four;
- the document boundaries in that array, Elias-Fano encoded;
- the document ids relative to the first, Elias-Fano encoded; documents with a null id come last and have no entry;
- a footer: bytes per token id, the first document id, the byte offsets of both Elias-Fano sections, and ``MAGIC``.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lendmill.llm import elias_fano
from lendmill.llm.texts import iter_chunk_slices, lengths_to_offsets, run_start_mask
from lendmill.llm.tokenizing import (
    TextEncoder,
    WordEncoder,
    load_tokenizer,
    cache_per_worker,
)
from lendmill.operators.ordering import with_exclusive_prefix_sum
from lendmill.sources.folders import Folder, require_paths_absent

MAGIC = b"TOKENS01"
FOOTER_DTYPE = np.dtype(
    [
        ("width", "<i8"),
        ("first_id", "<i8"),
        ("boundaries", "<i8"),
        ("doc_ids", "<i8"),
        ("magic", "S8"),
    ]
)
MANIFEST_SCHEMA = "name string, n_documents bigint, n_tokens bigint"
# Roll over to a new file once either limit is reached.
TOKENS_PER_FILE = 2**28
DOCUMENTS_PER_FILE = 2**20

_ENCODING_CHUNK_BYTES = 4 * 2**20
_TOKENS_PER_READ = 2**20


class _EncodedBatch(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


class TokenFile:
    """Random-access token file reader for tasks and training loops: ``with TokenFile(uri) as file: file.tokens(7)``."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        self._file = fs.open_input_file(path)
        footer_offset = self._file.size() - FOOTER_DTYPE.itemsize
        if (
            footer_offset < 0
            or self._file.read_at(len(MAGIC), self._file.size() - len(MAGIC)) != MAGIC
        ):
            self._file.close()
            raise ValueError(f"{uri} is no complete token file")
        (footer,) = np.frombuffer(
            self._file.read_at(FOOTER_DTYPE.itemsize, footer_offset), FOOTER_DTYPE
        )
        byte_width, self._first_id, boundaries_offset, doc_ids_offset, _ = footer
        self._id_type = np.dtype(f"<u{byte_width}")
        self.boundaries = elias_fano.from_bytes(
            self._file.read_at(doc_ids_offset - boundaries_offset, boundaries_offset)
        )
        self._doc_ids = elias_fano.from_bytes(
            self._file.read_at(footer_offset - doc_ids_offset, doc_ids_offset)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self.boundaries.length - 1

    def tokens(self, index: int, count: int = 1) -> np.ndarray:
        """Read the token ids of ``count`` consecutive documents, starting at position ``index`` in this file."""
        start, stop = (
            self._id_type.itemsize * int(pos)
            for pos in self.boundaries.values_at([index, index + count])
        )
        return np.frombuffer(self._file.read_at(stop - start, start), self._id_type)

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the ids of the documents at the given indices."""
        has_id = indices < self._doc_ids.length
        ids = np.zeros(len(indices), np.int64)
        ids[has_id] = (
            self._doc_ids.values_at(indices[has_id]).view(np.int64) + self._first_id
        )
        return pa.array(ids, mask=~has_id)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    word_by_word: bool = False,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write a new token directory in ascending ``doc_id`` order.

    ``word_by_word`` produces the same ids several times faster for tokenizers that split on and discard whitespace.
    Null or empty text is encoded as just the EOS token. Every row is written: duplicate ids are ordered by text hash,
    and null ids sort last. ``path`` must be on a file system that both Spark and Arrow can access.
    """
    spark = documents.sparkSession
    require_paths_absent(spark, path)
    base_uri = Folder(spark, path).uri()
    encoder_cls = WordEncoder if word_by_word else TextEncoder
    get_encoder = cache_per_worker(
        spark,
        tokenizer_file,
        lambda definition: encoder_cls(load_tokenizer(definition)),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                batch["text"], min(_ENCODING_CHUNK_BYTES, file_tokens)
            ):
                ids, offsets = get_encoder().encode(batch["text"][chunk])
                yield _EncodedBatch(
                    batch["doc_id"][chunk],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode(batches)
        for file_index, first_batch in enumerate(encoded):
            fits_uint16 = (
                max(*get_encoder().tokenizer.get_vocab().values(), eos_id) < 2**16
            )
            name = f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.tokens"
            counts = _write_file(
                f"{base_uri}/{name}",
                chain([first_batch], encoded),
                2 if fits_uint16 else 4,
                file_tokens,
            )
            yield pa.record_batch(
                [[name], *([count] for count in counts)],
                ["name", "n_documents", "n_tokens"],
            )

    sorted_df = documents.select(col("doc_id").cast("bigint"), "text")
    sorted_df = sorted_df.orderBy(col("doc_id").asc_nulls_last(), xxhash64("text"))
    sorted_df.mapInArrow(write_files, MANIFEST_SCHEMA).write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a token directory as one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    base_uri = Folder(spark, path).uri()
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    files = with_exclusive_prefix_sum(
        manifest, "before", "n_tokens", ["name"]
    ).repartition(max(1, manifest.count()))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{base_uri}/{entry['name']}") as file:
                yield from _read_file(file, entry["before"], packed)

    ids_type = "binary" if packed else "array<int>"
    return files.mapInArrow(
        read_files, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def _write_file(
    uri: str, batches: Iterable[_EncodedBatch], byte_width: int, file_tokens: int
) -> tuple[int, int]:
    """Write batches until the file is full or the input is exhausted. Return the document and token counts."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    lengths, doc_ids, n_documents = [], [], 0
    with fs.open_output_stream(path, compression=None) as stream:
        for batch in batches:
            stream.write(batch.ids.astype(f"<u{byte_width}").tobytes())
            lengths.append(batch.lengths)
            doc_ids.append(batch.doc_ids.drop_null().to_numpy().copy())
            n_documents += len(batch.lengths)
            if (
                stream.tell() >= byte_width * file_tokens
                or n_documents >= DOCUMENTS_PER_FILE
            ):
                break
        non_null_ids = np.concatenate(doc_ids)
        first_id = non_null_ids[0] if len(non_null_ids) else 0
        boundaries_offset = stream.tell()
        stream.write(
            elias_fano.encode(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        footer = np.array(
            (byte_width, first_id, boundaries_offset, stream.tell(), MAGIC),
            FOOTER_DTYPE,
        )
        stream.write(
            elias_fano.encode((non_null_ids - first_id).view(np.uint64)).to_bytes()
        )
        stream.write(footer.tobytes())
    return n_documents, boundaries_offset // byte_width


def _read_file(
    file: TokenFile, base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    offsets = file.boundaries.values_at(np.arange(len(file) + 1)).astype(np.int64)
    batch_boundaries = [
        *np.flatnonzero(run_start_mask(offsets[1:] // _TOKENS_PER_READ)).tolist(),
        len(file),
    ]
    for start, stop in pairwise(batch_boundaries):
        tokens = file.tokens(start, stop - start).astype("<u4")
        batch_offsets = (offsets[start : stop + 1] - offsets[start]).astype(np.int32)
        if packed:
            ids = pa.Array.from_buffers(
                pa.binary(),
                stop - start,
                [None, pa.py_buffer(4 * batch_offsets), pa.py_buffer(tokens)],
            )
        else:
            ids = pa.ListArray.from_arrays(batch_offsets, tokens.view("<i4"))
        span_columns = {
            "start": offsets[start:stop] + base_offset,
            "n_tokens": np.diff(offsets[start : stop + 1]),
        }
        yield pa.record_batch(
            {"doc_id": file.doc_ids(np.arange(start, stop)), **span_columns, "ids": ids}
        )
