"""Document quality rules: repeated passages, and bands of zstandard compression ratios.

Every document gets base measures (words, symbols, repeated lines and passages) and two kinds
of compression ratio, compressed over plain bytes: of the whole text, and of its fixed chunks.
Text that says the same again and again compresses far better than prose, and encoded or random
strings hardly at all, so both ends of the scale are rejected. Short texts compress less than
long ones; the limits therefore depend on the length that was compressed. Hex digits pack to half
their size however random they are, just as prose does, so they are judged by the bytes they spell.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.llm.word_hashes import WINDOW, give_back_memory, runs, window_hashes, word_hashes


class Band(NamedTuple):
    """Texts of ``min_bytes`` or more (up to the next band) pass with a ratio from ``low`` to ``high``."""

    min_bytes: int
    low: float
    high: float


#: Prose packs to about 0.7 at a few hundred bytes and 0.4 to 0.5 at many thousands. Up to 2 KB the upper limits lie just
#: under what random base64 in words of 8 to 30 characters packs to at the long end of each band; under 128 bytes the
#: compressor's own frame counts for too much to tell anything.
BANDS = (Band(0, 0.0, 9.9), Band(128, 0.30, 0.95), Band(192, 0.30, 0.91), Band(224, 0.30, 0.88), Band(320, 0.30, 0.86),
         Band(384, 0.30, 0.84), Band(448, 0.30, 0.83), Band(512, 0.27, 0.81), Band(640, 0.27, 0.79), Band(768, 0.27, 0.78),
         Band(1024, 0.27, 0.76), Band(1536, 0.27, 0.75), Band(2048, 0.24, 0.72), Band(16384, 0.20, 0.70))
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.5
LEVEL = 3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "zstd_ratio double, bad_chunk_share double, in_band boolean")

_HEX_RUN = re.compile(rb"[0-9A-Fa-f]{8,}")
_WORD_CHAR = np.ones(256, np.int64)
_WORD_CHAR[0x80:0xC0] = 0  # further bytes of a character
_WORD_CHAR[[0x20, *range(0x09, 0x0E)]] = 0
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a five-word window found twice or more, the first one included."""
    windows = window_hashes(words)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    covered[starts] += 1
    covered[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(covered)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def in_band(ratio: float, size: int, bands: tuple[Band, ...]) -> bool:
    band = max((b for b in bands if b.min_bytes <= size), key=lambda b: b.min_bytes)
    return band.low <= ratio <= band.high


def _spelled(run: re.Match[bytes]) -> bytes:
    """The bytes that a run of hex digits stands for; plain numbers and words stay."""
    digits = run[0]
    if digits.isdigit() or digits.isalpha():
        return digits
    even = len(digits) & ~1
    return bytes.fromhex(digits[:even].decode()) + digits[even:]


def fits_band(text: bytes, ratio: float, packer: zstandard.ZstdCompressor, bands: tuple[Band, ...]) -> bool:
    """Whether a text that packs to ``ratio`` is within its band, also with its hex digits read as bytes."""
    if not in_band(ratio, len(text), bands):
        return False
    spelled = _HEX_RUN.sub(_spelled, text)
    return spelled == text or in_band(len(packer.compress(spelled)) / len(spelled), len(text), bands)


def compression(text: bytes, packer: zstandard.ZstdCompressor, bands: tuple[Band, ...],
                chunk_bytes: int) -> tuple[float | None, float]:
    """The ratio of the whole text (null if empty) and the share of its bytes in chunks outside their band.

    The last chunk may be shorter than the others and is judged by the band of its own length.
    """
    if not text:
        return None, 0.0
    chunks = (text[i : i + chunk_bytes] for i in range(0, len(text), chunk_bytes))
    bad = sum(len(c) for c in chunks if not fits_band(c, len(packer.compress(c)) / len(c), packer, bands))
    return len(packer.compress(text)) / len(text), bad / len(text)


def measure(df: DataFrame, text_col: str = "text", bands: tuple[Band, ...] = BANDS, chunk_bytes: int = CHUNK_BYTES,
            max_bad_chunks: float = MAX_BAD_CHUNKS) -> DataFrame:
    """Add one struct column ``quality`` with ``MEASURES`` of the whole text; all other columns pass through.

    A null text counts as an empty one: no words, a null ratio, and within the bands.
    """

    @F.pandas_udf(MEASURES)
    def measures(text: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        rows = []
        for _, run in runs([t or b"" for t in text]):
            words, bounds = word_hashes(run)
            data = np.frombuffer(b"\n".join(run) + b"\n", np.uint8)
            starts = np.cumsum([0, *(len(t) + 1 for t in run[:-1])])
            chars, symbols = (np.add.reduceat(kind[data], starts).tolist() for kind in (_WORD_CHAR, _SYMBOL))
            for i, t in enumerate(run):
                own = words[bounds[i] : bounds[i + 1]]
                ratio, bad = compression(t, packer, bands, chunk_bytes)
                fits = ratio is None or bad <= max_bad_chunks and fits_band(t, ratio, packer, bands)
                rows.append((len(own), chars[i], symbols[i], repeated_lines(t), repeated_words(own), ratio, bad, fits))
        give_back_memory()
        return pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])

    return df.withColumn("quality", measures(F.col(text_col).cast("binary")))


def judge(df: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """``measure`` plus ``base_failed`` (too few words or too much repetition) and ``kept``."""
    q = F.col("quality")
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEAT_PERCENT * q.n_words)
    return (measure(df, text_col, **limits).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & q.in_band))


def keep_good(df: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The rows whose text passes every rule, with the columns of ``df``."""
    columns = [F.col(f"doc.`{c}`") for c in df.columns]
    packed = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("doc"), F.col(f"`{text_col}`").alias("text"))
    return judge(packed, **limits).where("kept").select(*columns)
