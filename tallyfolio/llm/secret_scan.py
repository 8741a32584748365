"""Detect credentials in text using regex patterns and a compression-based novelty score.

Three patterns match well-known secret formats. In addition, any string of eight or more characters assigned to a
sensitive name is a candidate. It is appended to its surrounding text and compressed with Zstandard, using a dictionary
of common identifiers. Names, paths and placeholders add few compressed bytes, while a random key adds nearly its length.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, desc, explode, lit, regexp_extract_all
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfolio.llm.corpus import select_texts

# Known secret formats: kind -> (pattern, minimum length of its last capture group).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KNOWN_SECRET_KINDS = tuple(_SECRET_PATTERNS)
NOVEL_SECRET_KIND = "novel"

# Below this length, compression cannot distinguish random strings from ordinary ones.
_MIN_SECRET_CHARS = 8
_MAX_NAME_CHARS = len("signature") + 24
# Sensitive contexts, each capturing only the candidate: a named value, a URL password, a private key body.
_VALUE_CHAR_CLASS = r"[A-Za-z0-9+/_.=~!@#$%^&*-]"
_CONTEXT_PATTERNS = (
    r"(?i:auth|bearer|basic|cred|key|pass|private|pwd|salt|secret|session|signature|token)[\w-]{0,24}"
    rf"""(?: is)?["'\]]{{0,2}}[ \t:=(>]{{1,8}}["'`]?"""
    rf"({_VALUE_CHAR_CLASS}{{{_MIN_SECRET_CHARS - 1},}}[A-Za-z0-9=]|{_VALUE_CHAR_CLASS}{{{_MIN_SECRET_CHARS - 1},}}[~!@#$%^&*+/_])",
    rf"://[^\s/:@]{{1,64}}:([^\s/@]{{{_MIN_SECRET_CHARS},}})@",
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{30,}[A-Za-z0-9+/=])",
)
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in _SECRET_PATTERNS.values()), *_CONTEXT_PATTERNS]
)
_IDENTIFIER_PATTERN = r"\b[A-Za-z][a-z]{1,15}+(?:[_A-Z][a-z]{2,15}+){1,5}\b"
# Words commonly used in source code identifiers and placeholders.
_CODE_WORDS = (
    "access account admin api application auth authentication authorization bearer cache change client config "
    "configuration connection context credentials current data database default development dummy enabled environ "
    "environment example file from generate get handler header here identifier insert key length load local manager "
    "name options password path placeholder private production provider public read redacted refresh replace "
    "request required response secret self server service session settings storage store string test token user "
    "username value variable with your"
).split()
# Reversed so the words match nothing but still give the compressor typical letter frequencies, even for short texts.
_LETTER_SAMPLE = " ".join(_CODE_WORDS)[::-1]
_CONTEXT_CHARS = 1024
_COMPRESSION_LEVEL = 19

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


def find_secrets(
    documents: DataFrame,
    identifiers: Sequence[str] | None = None,
    min_novelty: float = 0.75,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its secrets, ordered by start and then by kind.

    A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Matches of ``KNOWN_SECRET_KINDS``
    are always reported, and spans of different kinds may overlap. A candidate they do not fully cover is reported
    as ``NOVEL_SECRET_KIND`` if its ``novelty`` (compressed bytes added per character) is at least ``min_novelty``.
    ``identifiers`` seed the compression dictionary and default to ``find_common_identifiers(documents)``.

    Null or empty texts have no spans, long texts are not truncated, and duplicate rows are preserved.
    """
    identifiers = (
        find_common_identifiers(documents) if identifiers is None else list(identifiers)
    )
    scan = partial(_scan_rows, identifiers=identifiers, min_novelty=min_novelty)
    return select_texts(documents).mapInArrow(scan, from_arrow_schema(_RESULT_SCHEMA))


def find_common_identifiers(documents: DataFrame, limit: int = 2000) -> list[str]:
    """Return the top ``limit`` snake-case and camel-case identifiers by document frequency.

    Only identifiers made of word-like parts count, so a widely copied key cannot enter the compression dictionary.
    """
    names = array_distinct(regexp_extract_all("text", lit(_IDENTIFIER_PATTERN), 0))
    counts = (
        documents.select(explode(names).alias("name"))
        .groupBy("name")
        .count()
        .where("count > 1")
    )
    return [
        row["name"]
        for row in counts.orderBy(desc("count"), "name").limit(limit).collect()
    ]


class NoveltyScorer:
    """Scores a string by how much it increases the compressed size of its context."""

    def __init__(self, identifiers: Sequence[str]):
        case_variants = [
            "_".join(_CODE_WORDS),
            "_".join(_CODE_WORDS).upper(),
            "".join(map(str.title, _CODE_WORDS)),
        ]
        # Matches near the end of a dictionary are the cheapest to encode, so the most common identifiers go last.
        content = " ".join([*reversed(identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_content_size=False
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes added per character of ``text[start:end]``, ignoring nearby repeats of it."""
        candidate = text[start:end]
        context = f"{text[end : end + _CONTEXT_CHARS]}\n{text[max(start - _CONTEXT_CHARS, 0) : start]}"
        context = _LETTER_SAMPLE + context.replace(candidate, "")
        return (self._size(context + candidate) - self._size(context)) / len(candidate)

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode()))


def _scan_rows(
    batches: Iterable[pa.RecordBatch], identifiers: Sequence[str], min_novelty: float
) -> Iterator[pa.RecordBatch]:
    scorer = NoveltyScorer(identifiers)
    for batch in batches:
        # A single Arrow regex pass filters out nearly all texts, much faster than running each pattern separately.
        has_match = pc.match_substring_regex(
            batch["text"], _PREFILTER_PATTERN
        ).to_pylist()
        spans = [
            _find_secret_spans(text.as_py(), scorer, min_novelty) if hit else []
            for text, hit in zip(batch["text"], has_match)
        ]
        yield pa.record_batch(
            [batch["doc_id"], pa.array(spans, pa.list_(_SPAN_TYPE))],
            schema=_RESULT_SCHEMA,
        )


def _find_secret_spans(
    text: str, scorer: NoveltyScorer, min_novelty: float
) -> list[tuple]:
    spans, covered = [], bytearray(len(text))

    def add_span(kind: str, start: int, end: int, novelty: float | None = None) -> None:
        spans.append((kind, start, end, novelty))
        covered[start:end] = b"\1" * (end - start)

    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                add_span(kind, *match.span())
    for start, end in _find_candidate_spans(text):
        if (
            not all(covered[start:end])
            and (novelty := scorer.novelty(text, start, end)) >= min_novelty
        ):
            add_span(NOVEL_SECRET_KIND, start, end, novelty)
    return sorted(spans, key=lambda span: span[1])


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of strings in a sensitive context, skipping masked values and ordinary prose words."""
    for pattern in _CONTEXT_PATTERNS:
        search = re.compile(pattern, re.ASCII).search
        position = 0
        while match := search(text, position):
            word = match[1].rstrip("!*/_")
            is_masked = len(set(match[1])) <= 2
            if not is_masked and not (word.isalpha() and word[1:].islower()):
                yield match.span(1)
            # A matched value may end with the next sensitive name, as in "private signing_key = ...".
            position = max(match.start(1), match.end(1) - _MAX_NAME_CHARS)
