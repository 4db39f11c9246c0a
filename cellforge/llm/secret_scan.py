"""Find credentials in texts: candidate strings, judged by a random forest.

Keys and tokens are easy to match and hard to tell from commit hashes, checksums, file paths and
long identifiers. Every candidate is described by its length, the transitions between its
characters, how much of it is made of dictionary words, the path of its document and the words next
to it. A forest trained on labelled findings then removes the false positives.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import trees
from cellforge.llm.word_hashes import give_back_memory

#: A run of key characters with a digit and a letter; an equals sign ends a name, unless it pads the run.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:==?(?![A-Za-z0-9+/_-]))?")
#: What follows an assignment to a name that stands for a secret: a quoted text or an unbroken one, of any length.
ASSIGNMENT = re.compile(r"[=:]")
SECRET_NAME = re.compile(r"(?:token|secret|passw(?:or)?d|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential)\w{0,12}[\"']?\s{0,3}$", re.I)
VALUE = re.compile(r"""\s{0,3}(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>]*[^\s"'<>.,;:)\]}]))""")
#: Characters before a candidate in which its neighbouring words are looked for.
REACH = 40
REPLACEMENT = "[SECRET]"

FEATURES = ("length", "class_changes", "letter_surprise", "digit_share", "dictionary_share", "example_path", "secret_word",
            "harmless_word", "assigned", "reference", "consonants")

DICTIONARY = """
able about access account action active address admin after agent all alpha amount any app apple archive area array article
asset author auto back backup base basic batch beta big bill black block blue board body book box branch brand bridge build
button cache call camera card case center change channel chart check child city class clean client clock close cloud code color
column com comment common company config connect content control copy core cost count country create current custom data date
day default delete demo design detail device dev digital display doc document domain down draft drive edit email end engine
english entry error event example export face factory fast feature field file filter final find fire first flow folder font food
form format forum frame free from front full function game general get global gold good graph green group guide hand head health
help here high history home host house html icon image import index info input install internal invoice issue item job join json
key label land language large last layer layout left level library light like limit line link list live load local location lock
log long machine mail main manager map mark market master match media member memory menu message meta method mobile mode model
module month more music name nation network new news next night node north note number object office old online open option order
other output owner package page panel paper parent part party path pay payment people phone photo place plan play player plugin
point pool port position post power preview price print private process product profile program project property public query
quick range rate reader record red region release remote report request reset resource response result return review right river
road room root route rule sale sample save scale school screen script search second section security select send series server
service session set setting share shop short show side signal simple single site size small social software sound source south
space special speed sport staff stage standard star start state static station status step stock stop store story stream street
string student style submit summary summer support switch system tab table target task team test text theme thread time title
token tool top total track trade train travel tree type under union unit update upload url use user util value version video view
visit wall watch water web week white wide window winter word work world write year your zone
""".split()
_WORDS = re.compile("|".join(sorted((w for w in DICTIONARY if len(w) > 3), key=len, reverse=True)), re.I)
SECRET_WORDS = re.compile(r"(?:token|secret|passw(?:or)?d|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|auth\w*|bearer)\W*\w{0,8}\W*$", re.I)
HARMLESS_WORDS = re.compile(r"(?:commit|revision|sha-?\d*|md5|checksum|digest|hash|etag|uuid|guid|id|build|version|image|file|path|see|url|ref)\W*$", re.I)
#: Values that only refer to a secret: variables, calls, attributes and placeholders.
REFERENCE = re.compile(r"^[$<{%&*]|\w[(\[]|^[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+$|^(?:None|null|true|false|str|string|x+|\.+)$", re.I)
CONSONANTS = re.compile(r"[b-df-hj-np-tv-xz]+")
EXAMPLE_PATH = re.compile(r"\b(?:tests?|examples?|fixtures?|samples?|mocks?|docs?|tutorials?)\b", re.I)


@lru_cache(maxsize=1)
def _letter_pairs() -> tuple[dict[str, float], float]:
    """Surprise in bits of each pair of letters by the dictionary, and that of an unseen pair."""
    pairs = Counter(w[i : i + 2] for w in DICTIONARY for i in range(len(w) - 1))
    total = sum(pairs.values()) + 26 * 26
    return {p: -math.log2((n + 1) / total) for p, n in pairs.items()}, math.log2(total)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(candidate: str, before: str, path: str) -> tuple[float, ...]:
    """``FEATURES`` of a candidate with the text before it and its document's path."""
    known, unseen = _letter_pairs()
    kinds, low, n = [_kind(c) for c in candidate], candidate.lower(), len(candidate)
    letters = [known.get(low[i : i + 2], unseen) for i in range(n - 1) if low[i : i + 2].isalpha()]
    return (n, sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, n - 1), sum(letters) / len(letters) if letters else unseen,
            kinds.count(0) / n, sum(map(len, _WORDS.findall(candidate))) / n, float(bool(EXAMPLE_PATH.search(path))),
            float(bool(SECRET_WORDS.search(before))), float(bool(HARMLESS_WORDS.search(before))),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(bool(REFERENCE.search(candidate))),
            max(map(len, CONSONANTS.findall(low)), default=0))


def candidates(text: str) -> Iterator[tuple[int, str, str]]:
    """Start, string and text before of each candidate: long runs of key characters, and values assigned to secret names."""
    for m in CANDIDATE.finditer(text):
        if re.search(r"\d", m[0]) and re.search(r"[A-Za-z]", m[0]):
            yield m.start(), m[0], text[max(0, m.start() - REACH) : m.start()]
    end = 0
    for m in ASSIGNMENT.finditer(text):
        if m.start() >= end and SECRET_NAME.search(text[max(0, m.start() - REACH) : m.start()]):
            if value := VALUE.match(text, m.end()):
                start, end = value.span(value.lastindex)
                yield start, text[start:end], text[max(0, start - REACH) : start]


def example_findings() -> list[tuple[str, str, str, int]]:
    """Labelled findings ``path, before, candidate, is_secret``, made up for training; no key in them is real.

    Random-looking strings come from a hash of their place in the list, in the shapes that keys,
    hashes and identifiers usually have.
    """
    def noise(i: int, size: int, letters: str) -> str:
        stream = b"".join(hashlib.sha256(f"{i}/{k}".encode()).digest() for k in range(size // 32 + 1))
        return "".join(letters[b % len(letters)] for b in stream[:size])

    letters = "abcdefghijklmnopqrstuvwxyz"
    hexes, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    paths = ("src/app/settings.py", "deploy/prod.env", "web/page", "notes", "mail/archive", "tests/fixtures/data.json", "docs/guide.md")
    given = ('token = "', 'api_key: ', "password=", 'secret_key="', "Authorization: Bearer ", "access key ", "auth_token=", "TOKEN = \"",
             "my password is ", "credentials: ")
    plain = ("commit ", "sha256: ", "md5 checksum ", "id=", "file ", "etag: \"", "revision ", "uuid: ", "build ", "digest ")
    assigned = ("password: ", "password=", 'token = "', "pwd=", "api_key: ", "secret: '", "DB_PASSWORD=")
    endings = ("", "s", "ed", "ing", "er")
    small = ("the", "is", "a", "must", "your", "and", "of", "for", "wrong", "missing", "expired", "invalid", "none")
    prose = ("and then the ", "as shown in ", "we found that ", "", "| ", "called ")
    rows = []
    for i in range(240):
        path, size = paths[i % len(paths)], (20, 32, 40, 64)[i % 4]
        key = noise(i, size, (hexes, mixed, mixed + "+/", hexes.upper())[i // 4 % 4])
        word = [DICTIONARY[(i * k + 31 * k) % len(DICTIONARY)] for k in (7, 13, 29, 41)]
        name = ("-".join(word), "_".join(word), "".join(w.title() for w in word), "/".join(["", *word]))[i % 4] + str(i)
        in_example = bool(EXAMPLE_PATH.search(path))
        first, last = word[0], word[1].title()
        password = (noise(i, 8 + i % 8, mixed + "!$.@#%&*"), f"{first[::-1] if i % 2 else first}{i % 10}{'!$.@#'[i % 5]}{last}", noise(i, 8 + i % 7, letters))[i % 3]
        rows += [(path, given[i % len(given)], key, 1),  # a telling word outweighs the path
                 (path, assigned[i % len(assigned)], password, 1),
                 (path, assigned[i // 2 % len(assigned)], (word[0] + endings[i // 3 % 5], word[1].title(), small[i // 3 % len(small)])[i % 3], 0),
                 (path, assigned[i % len(assigned)], word[2] + endings[i % 5], 0),
                 (path, assigned[i // 2 % len(assigned)], "re" + word[3] + endings[i // 5 % 5], 0),
                 (path, assigned[i // 3 % len(assigned)], (f"${{{first if i % 2 else first.upper()}", f"{first}.{word[1]}", f"get_{first}({word[1]})", f"<{first}>", "None")[i % 5], 0),
                 (path, plain[i % len(plain)], key, 0),
                 (path, (*given, *plain, *prose)[i % 26], name, 0),
                 (path, prose[i % len(prose)], noise(i + 999, size, mixed + "+/"), int(not in_example)),  # here the path decides
                 (path, prose[i // 3 % len(prose)], noise(i + 999, 16 + i % 9, "0123456789") + "-a", 0),
                 (path, 'secret: "', " ".join([small[i % len(small)], *word]), 0)]
    return rows


def train_forest(spark: SparkSession, findings: list[tuple[str, str, str, int]] | None = None, n_trees: int = 25) -> list[trees.Tree]:
    """Fit the forest to labelled findings: by default ``example_findings``, better your own reviewed ones."""
    findings = findings or example_findings()
    rows = [(*map(float, describe(key, before, path)), float(label)) for path, before, key, label in findings]
    # One partition: the forest's random draws must not depend on the number of cores.
    return trees.train(spark.createDataFrame(rows, [*FEATURES, "is_secret"]).coalesce(1), FEATURES, "is_secret", n_trees, max_depth=8)


def _scan(texts: pd.Series, paths: pd.Series, forest: list[trees.Tree], threshold: float) -> list[list[tuple[int, int, float]]]:
    """Start, length and score of the secrets in each text, in order; of overlapping ones, the whole stretch counts once."""
    found = [(i, start, len(key), describe(key, before, path or ""))
             for i, (text, path) in enumerate(zip(texts, paths)) if text for start, key, before in candidates(text)]
    out: list[list[tuple[int, int, float]]] = [[] for _ in texts]
    if found:
        for (i, start, size, _), p in zip(found, trees.score(forest, np.array([f[3] for f in found])).tolist()):
            if p >= threshold:
                out[i].append((start, size, p))
    for own in out:
        own.sort()
        for k in range(len(own) - 1, 0, -1):
            (a, n, p), (b, m, q) = own[k - 1 : k + 1]
            if b < a + n:
                own[k - 1 : k + 1] = [(a, max(a + n, b + m) - a, max(p, q))]
    return out


def _columns(text_col: str, path_col: str | None) -> tuple[Column, Column]:
    return F.col(f"`{text_col}`"), F.col(f"`{path_col}`").cast("string") if path_col else F.lit("")


def find_secrets(docs: DataFrame, text_col: str = "text", path_col: str | None = "source", threshold: float = 0.5,
                 findings: list[tuple[str, str, str, int]] | None = None) -> DataFrame:
    """Add ``secrets``: start (from 0, in characters), length and score of each one; empty for null texts.

    ``path_col`` says where a document comes from; a null path tells nothing.
    """
    forest = train_forest(docs.sparkSession, findings)

    @F.pandas_udf("array<struct<start:int,length:int,score:double>>")
    def scan(text: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "length": n, "score": p} for a, n, p in own] for own in _scan(text, path, forest, threshold)],
                         dtype=object)

    return docs.withColumn("secrets", scan(*_columns(text_col, path_col)))


def redact_secrets(docs: DataFrame, text_col: str = "text", path_col: str | None = "source", threshold: float = 0.5,
                   findings: list[tuple[str, str, str, int]] | None = None) -> DataFrame:
    """Replace each secret of ``text_col`` by ``[SECRET]``; all other text, nulls included, stays as it is."""
    forest = train_forest(docs.sparkSession, findings)

    @F.pandas_udf("string")
    def redact(text: pd.Series, path: pd.Series) -> pd.Series:
        out = []
        for t, own in zip(text, _scan(text, path, forest, threshold)):
            parts, last = [], 0
            for start, size, _ in own:
                parts += [t[last:start], REPLACEMENT]
                last = start + size
            out.append("".join([*parts, t[last:]]) if own else t)
        give_back_memory()
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, redact(*_columns(text_col, path_col)))
