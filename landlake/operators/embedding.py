"""Text to vector with an encoder the caller supplies.

An encoder is described by a small picklable spec (name, dimension, loader);
the model itself is loaded once per Python worker and reused by every task
that worker runs.  Texts reach it in Arrow batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from landlake.session import ship_package

# Encoders already loaded in this worker process, by spec name.
_LOADED: dict[str, Callable[[list[str]], np.ndarray]] = {}


@dataclass(frozen=True)
class EncoderSpec:
    """Name and dimension of an encoder, and how to load it on a worker.

    ``load`` returns a function from a list of texts to an ``(n, dim)`` array.
    """
    name: str
    dim: int
    load: Callable[[], Callable[[list[str]], np.ndarray]] = field(compare=False)

    def model(self) -> Callable[[list[str]], np.ndarray]:
        if self.name not in _LOADED:
            _LOADED[self.name] = self.load()
        return _LOADED[self.name]


# Tokens whose dimension is remembered, and texts that are counted together.
_CACHE_TOKENS, _TEXTS_TOGETHER = 1 << 18, 1000


class _Dimensions(dict):
    """Dimension of every token; those seen before are looked up, since tokens repeat across texts."""

    def __init__(self, dim: int):
        super().__init__()
        self.dim = dim

    def __missing__(self, token: str) -> int:
        if len(self) >= _CACHE_TOKENS:
            self.clear()
        self[token] = found = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % self.dim
        return found


def hashing_encoder(dim: int = 256) -> EncoderSpec:
    """Token feature hashing: a lexical encoder that needs no model files.

    The text is lower-cased and split on runs of white space; each token adds
    1 to dimension (first 8 hex digits of its MD5, as an integer) mod ``dim``.
    """
    def load():
        dimensions = _Dimensions(dim)

        def encode(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float32)
            for start in range(0, len(texts), _TEXTS_TOGETHER):
                tokens = [text.lower().split() if text else [] for text in texts[start:start + _TEXTS_TOGETHER]]
                rows = np.repeat(np.arange(len(tokens)) * dim, list(map(len, tokens)))
                at = np.fromiter(map(dimensions.__getitem__, chain.from_iterable(tokens)), np.int64, len(rows))
                counts = np.bincount(rows + at, minlength=len(tokens) * dim)
                out[start:start + len(tokens)] = counts.reshape(-1, dim)
            return out
        return encode
    return EncoderSpec(name=f"md5-feature-hashing-{dim}", dim=dim, load=load)


def embed_texts(df: DataFrame, encoder: EncoderSpec, text: str = "text",
                output: str = "embedding") -> DataFrame:
    """Add ``output`` = the encoder's vector of column ``text``."""
    ship_package(df.sparkSession)
    spec = encoder

    @pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = spec.model()
        for texts in batches:
            vectors = model(texts.fillna("").tolist())
            yield pd.Series(list(np.asarray(vectors, dtype=np.float32)))

    return df.withColumn(output, _embed(F.col(text)))
