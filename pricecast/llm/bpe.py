"""Text encoding and decoding with a word-level BPE tokenizer from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from pricecast.llm.merge_trie import MergeTable
from pricecast.llm.texts import BatchFunction, map_batches

TRIE_WORDS = 8_192
MAX_REMEMBERED_BYTES = 32 << 20


class WordBpe:
    """A byte-level tokenizer that drops white space and merges within words.

    The file is read where the job is submitted and broadcast. Its normaliser and its splitting into
    words are left to the ``tokenizers`` library, whose Unicode tables decide them; the merging is
    done by ``MergeTable``.
    """

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        spec_json = Path(path).read_text(encoding="utf-8")
        _validate_tokenizer_spec(json.loads(spec_json))
        self._file = spark.sparkContext.broadcast(spec_json)

    def encode(self, text: Column) -> Column:
        """Encode text as token ids without truncation; null or blank text yields an empty array.

        No special tokens are added, but any that appear in the text are mapped to their ids.
        Invalid UTF-8 bytes are decoded as the replacement character. The result depends only on the
        text, so duplicate rows are encoded identically.
        """
        text_bytes = coalesce(text.cast("string"), lit("")).cast("binary")
        return map_batches(self.batch_encoder, "array<int>", text_bytes)

    def decode(self, ids: Column) -> Column:
        """Decode ids to space-separated tokens, as ``tokenizers`` does when no decoder is set.

        Special tokens are kept, and null or unknown ids are skipped. A null array yields null.
        """
        return map_batches(self.batch_decoder, "string", ids.cast("array<int>"))

    def batch_encoder(self) -> BatchFunction:
        """Return ``encode`` as a batch function, so steps in a task can share one Python worker."""
        return BatchEncoder(json.loads(self._file.value))

    def batch_decoder(self) -> BatchFunction:
        """Return ``decode`` as a batch function for use inside a task."""
        spec = json.loads(self._file.value)
        id_to_token = {
            id_: token for token, id_ in (spec["model"]["vocab"] | _added(spec)).items()
        }
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
        )
        return lambda id_lists: _join_tokens(id_lists, tokens)


class BatchEncoder:
    """Per-task encoder that caches whitespace-delimited spans. Only cache misses reach Python."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self._split = _build_word_splitter(spec)
        self._added = _added(spec)
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._runs.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        span_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        num_cached = len(self._runs)
        spans = span_lists.flatten().view(pa.binary())
        dict_encoded = pa.concat_arrays([self._runs, spans]).dictionary_encode()
        self._runs = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(self._runs[num_cached:])]
        )
        span_ids = self._ids.take(dict_encoded.indices[num_cached:])
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            span_ids.offsets.take(span_lists.offsets), span_ids.values
        )

    def _forget(self) -> None:
        self._runs, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_new(self, spans: pa.Array) -> pa.Array:
        """Encode uncached spans, sorted so shared prefixes fall in the same bounded-size trie."""
        order = pc.sort_indices(pc.ascii_lower(spans.view(pa.string()))).to_numpy()
        chunks = [self._ids[:0]]
        for batch in batched(
            spans.take(order).to_numpy(zero_copy_only=False), TRIE_WORDS
        ):
            pieces = [self._pieces(span.decode(errors="replace")) for span in batch]
            ids = self._merges.encode(
                piece for piece in chain(*pieces) if isinstance(piece, str)
            )
            ids.update({id_: [id_] for id_ in self._added.values()})
            span_ids = [
                [id_ for piece in span for id_ in ids[piece]] for span in pieces
            ]
            chunks.append(pa.array(span_ids, self._ids.type))
        return pa.concat_arrays(chunks).take(np.argsort(order))

    def _pieces(self, span: str) -> list[str | int]:
        """Split a whitespace-delimited span into words and added-token ids, in order."""
        pieces: list[str | int] = []
        for part in self._around_added(span):
            pieces += [self._added[part]] if part in self._added else self._split(part)
        return pieces


def _added(spec: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in spec["added_tokens"]}


def _build_word_splitter(spec: dict):
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported = list(
        map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
    )
    for token in spec["added_tokens"]:
        unsupported += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if (
        model["type"] != "BPE"
        or any([*unsupported, spec["decoder"]])
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or _build_word_splitter(spec)(" a\tb \n") != ["a", "b"]
    ):
        raise ValueError(
            "expected a byte-level BPE that drops white space and has no decoder"
        )


def _join_tokens(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Join each list's tokens with spaces. ``tokens`` ends in a null sentinel for unknown ids."""
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    decoded = tokens.take(np.minimum(ids, len(tokens) - 1))
    offsets = np.append(0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum())
    if decoded.null_count:
        null_indices = pc.indices_nonzero(decoded.is_null()).to_numpy()
        decoded = decoded.drop_null()
        offsets = offsets - null_indices.searchsorted(offsets)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, decoded, mask=id_lists.is_null()), " "
    )
