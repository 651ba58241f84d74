"""Writing token ids as length-delimited binary records, with an offset index for shuffled reads.

A record is one document: the payload's length (8 bytes), a masked checksum of
the length, the ids as little-endian unsigned integers of 2 bytes, or of 4 if
the vocabulary needs them, and a masked checksum of the ids.  Data files follow the order of the documents' keys.  The
index, a Parquet table, says where each record lies; it lists only files whose
task committed, so what a lost executor left half written is never read.
"""

from __future__ import annotations

import string
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logbrook.llm.texts import pieces

END_ID = 1
#: Words that a worker remembers the ids of.
MOST_WORDS = 1_500_000
#: Letters of the first alphabets.  Others, and the one capital left out, may become a letter and a mark, which then belongs to
#: the punctuation after it.
_PLAIN = r"^[A-Za-z\x{C0}-\x{12F}\x{131}-\x{85F}]+$"
_ODD_SPACES = r"[\x1c-\x1f]"
_HEAD = struct.Struct("<QI")


def masked(checksum: int) -> int:
    """A checksum rotated and shifted, so that checksums of data that holds checksums stay strong."""
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(zlib.crc32(length))) + payload + struct.pack(
        "<I", masked(zlib.crc32(payload))
    )


def unframe(record: bytes) -> bytes:
    """The payload of a record; a ValueError if a checksum or the length is wrong."""
    length, check = _HEAD.unpack_from(record)
    payload = record[_HEAD.size : -4]
    if check != masked(zlib.crc32(record[:8])) or length != len(payload) or record[-4:] != struct.pack(
        "<I", masked(zlib.crc32(payload))
    ):
        raise ValueError("damaged record")
    return payload


class WordIds:
    """Ids of words, remembered, for tokenizers that lower-case and never join text across white space.

    A word and the punctuation after it are remembered apart, where the tokenizer is sure to part them too.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.number = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.known: dict[str, bytes] = {}

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.number).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words: plain ones a hundred at a time, the ids of each being those of one stretch of letters."""
        plain = sorted(w for w in words if w.isalpha())
        single = [w for w in words if not w.isalpha()]
        for start in range(0, len(plain), 100):
            some = plain[start : start + 100]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            cuts = np.flatnonzero(np.diff(np.array(found.word_ids))) + 1
            if len(cuts) + 1 != len(some):  # a letter became a letter and a mark, so that a word fell apart
                single += some
                continue
            ids, size = self.pack(found.ids), int(self.number[-1])
            ends = [*(cuts * size).tolist(), len(ids)]
            self.known.update(zip(some, (ids[a:b] for a, b in zip([0, *ends], ends))))
        for word, found in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            self.known[word] = self.pack(found.ids)

    def _of_words(self, words: pa.Array) -> list[bytes]:
        """The ids of distinct words; all others are forgotten once there are more than MOST_WORDS."""
        if len(self.known) > MOST_WORDS:
            self.known = {}
        found = list(map(self.known.get, _strings(words)))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            unknown = words.take(pa.array(new))
            first = _without_ending(unknown)
            whole, letters = _strings(unknown), _strings(first)
            endings = [word[len(start) :] for word, start in zip(whole, letters)]
            self._learn({*letters, *endings} - self.known.keys())
            ids = list(map(bytes.__add__, map(self.known.get, letters), map(self.known.get, endings)))
            self.known.update(zip(whole, ids))
            for i, each in zip(new, ids):
                found[i] = each
        return found

    def of(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts, as the tokenizer gives them."""
        whole = pa.array([text or "" for text in texts], pa.large_string())
        # Some white space to Arrow is a symbol to the tokenizer; a text with it is encoded as a whole.
        odd = pc.match_substring_regex(whole, _ODD_SPACES)
        split = pc.utf8_split_whitespace(pc.if_else(odd, "", whole))
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._of_words(words.dictionary), pa.large_binary()).take(words.indices)
        _, ends, packed = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        found = [packed[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist():
            found[i] = self.pack(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return found


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist


def _without_ending(words: pa.Array) -> pa.Array:
    """Each word in small letters and without the punctuation at its end, if it is plain letters before that; else the word."""
    letters = pc.utf8_rtrim(words, string.punctuation)
    plain = pc.and_(pc.utf8_is_alpha(letters), pc.match_substring_regex(letters, _PLAIN))
    return pc.if_else(plain, pc.ascii_lower(letters), words)


_WORDS: dict[str, WordIds] = {}


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder that Spark names, where local ones are ``/...`` or ``file:/...``."""
    local = folder.removeprefix("file:")
    return fs.FileSystem.from_uri(f"file:///{local.lstrip('/')}" if local.startswith("/") else folder)


def write_records(
    docs: DataFrame, folder: str, tokenizer: str, text: str = "text", key: str = "doc_id", end_id: int = END_ID
) -> None:
    """Encode every document, add ``end_id`` and write data files and their index under the new ``folder``.

    The tokenizer must lower-case and drop white space.  It is a file of the tokenizers library that every
    executor can open.  A null text counts as empty and gives the end id alone.  Documents with equal keys, or null
    ones, which come first, each get a record.
    """
    store, path = _open(folder)
    store.create_dir(f"{path}/data", recursive=True)
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, file string, tokens_before bigint, offset bigint, length bigint, n_tokens bigint, id_bytes int"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WORDS.get(tokenizer) or _WORDS.setdefault(tokenizer, WordIds(tokenizer))
        end, id_bytes = words.pack([end_id]), int(words.number[-1])
        store, path = _open(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        out, at, tokens = None, 0, 0
        for batch in pieces(batches, text):
            out = out or store.open_output_stream(f"{path}/data/{name}")
            places = []
            for ids in words.of(batch.column(text).to_pylist()):
                payload = ids + end
                record = frame(payload)
                out.write(record)
                places.append((name, tokens, at, len(record), len(payload) // id_bytes, id_bytes))
                at += len(record)
                tokens += len(payload) // id_bytes
            columns = [pa.array(c) for c in zip(*places)]
            columns[-1] = columns[-1].cast(pa.int32())
            names = [key, "file", "tokens_before", "offset", "length", "n_tokens", "id_bytes"]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], names=names)
        if out:
            out.close()

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every record read back through the index and checked: key, ``start``, ``n_tokens`` and the ids as ``tokens``, 4 bytes each.

    ``start`` counts the ids of all records before it, in the order of the keys.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    before = F.coalesce(
        F.sum("file_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    placed = (
        index.join(files.select("file", before.alias("before")), "file")
        .select(key, "file", "offset", "length", "id_bytes", (F.col("tokens_before") + F.col("before")).alias("start"))
    )
    schema = f"{key} {index.schema[key].dataType.simpleString()}, start bigint, n_tokens bigint, tokens binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        opened, name = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                payloads = []
                for row in rows.select(["file", "offset", "length", "id_bytes"]).to_pylist():
                    if row["file"] != name:
                        name = row["file"]
                        opened = store.open_input_file(f"{path}/data/{name}")
                    ids = np.frombuffer(unframe(opened.read_at(row["length"], row["offset"])), f"<u{row['id_bytes']}")
                    payloads.append(ids.astype("<u4").tobytes())
                counts = pa.array([len(p) // 4 for p in payloads], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(key), rows.column("start"), counts, pa.array(payloads, pa.binary())
                    ], names=[key, "start", "n_tokens", "tokens"]
                )

    return placed.mapInArrow(read, schema)
