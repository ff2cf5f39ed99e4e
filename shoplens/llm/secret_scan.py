"""Finding credentials in texts: known forms, and random strings by token efficiency.

A tokenizer's vocabulary holds the strings that people write.  Text takes few
tokens, a random key takes many, so a low number of characters per token gives
away keys of unknown form.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

# Words of a text that may be keys: long, without the marks of prose.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Forms that look random but are public: checksums, UUIDs, numbers, and names made of several words.
KNOWN = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9+/_=-]+|[+/_=-]*(?:[A-Z]?[a-z]+|[A-Z]+)(?:[+/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))+[+/_=-]*)"
)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def vocabulary(path: str):
    """A tiktoken encoding from a file of ranks; Python workers keep it between tasks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_spans(text: str, encoding, most_per_token: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then by kind, in code points."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known_forms = list(found)
    for m in CANDIDATE.finditer(text):
        if KNOWN.fullmatch(m[0]) or any(start < m.end() and m.start() < end for _, start, end in known_forms):
            continue
        if len(m[0]) < most_per_token * len(encoding.encode_ordinary(m[0])):
            found.append(("random", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with ``mark`` in place of each stretch of overlapping spans."""
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join(kept) + text[at:]


def scan(docs: DataFrame, ranks: str, *, most_per_token: float = 1.9, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end) of secrets, and ``redacted``, the text without them.

    Needs a string column ``text``; columns named as an added one are replaced.
    A null text has no spans and stays null.  Texts are scanned whole, each row
    on its own, so repeated rows get equal results and an empty table stays
    empty.  ``ranks`` is the path of a tiktoken vocabulary.  Beside the known
    forms, strings of 20 characters or more with under ``most_per_token``
    characters per token are secrets, unless they are checksums, UUIDs, numbers
    or names made of
    several words.
    """
    kept = docs.drop("spans", "redacted")
    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
    schema = T.StructType(list(kept.schema.fields)).add("spans", T.ArrayType(span)).add("redacted", "string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks)
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans, texts = [], []
            for value in batch.column("text"):
                text = value.as_py()
                found = find_spans(text or "", encoding, most_per_token)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                texts.append(redact(text, found, mark) if found else None)
            # Texts without a secret are passed on as they came.
            redacted = pc.coalesce(pa.array(texts, pa.string()), batch.column("text").cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(spans, kinds), redacted], [*batch.schema.names, "spans", "redacted"]
            )
        pa.default_memory_pool().release_unused()

    return kept.mapInArrow(find, schema)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan(docs, default_ranks()).select("doc_id", "spans")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.sha2(listed(of(*KINDS[:3])), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), listed(F.col("spans")).alias("spans"))
