"""Detect and redact credentials, including those recognizable only from several matches together.

Strong patterns are always reported. Others are weak: a user name, a URL or a random-looking token is usually harmless.
A weak match is reported only if an interval join finds a complementary match nearby in the same paragraph: a secret
for an identifier or endpoint, and vice versa. Everything is implemented as Spark expressions, and detection shuffles
only offsets, never texts or secrets.
"""

from __future__ import annotations

from string import ascii_letters, digits
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from playmart.llm.rows import ROW, pack_row, unpack_row, text_key
from playmart.operators.frames import union_all
from playmart.operators.joins import (
    broadcast_join,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from playmart.storage.scratch import materialize

# Maximum distance, in characters, between complementary matches.
MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"


class CredentialPattern(NamedTuple):
    """A detection rule for one component of a credential.

    `pattern` has one capture group, which defines the span and must end where the match ends. Spans that do not match
    the `check` regex are dropped.
    """

    kind: str
    role: Literal["secret", "identifier", "endpoint", "boundary"]
    pattern: str
    check: str = ""
    weak: bool = True


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"',;&<>\[\]]+)"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_SECRET_NAMES = (
    r"password|passwd|secret|(?:access|account|private)_?key|\b(?:pwd|pass|pin)"
)
_IDENTIFIER_NAMES = r"user_?(?:name|id)?|login|client_?id|account_?(?:name|id)?|\buid"
_ENDPOINT_NAMES = "host_?(?:name)?|server|endpoint"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        "^.{6}",
        weak=False,
    ),
    CredentialPattern("access", "identifier", "(AKIA[A-Z0-9]{16,})", weak=False),
    CredentialPattern("hex", "secret", "([0-9a-f]{24,})", weak=False),
    CredentialPattern(
        "blob",
        "secret",
        "([A-Za-z0-9+/]{32,}={0,2})",
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
    ),
    CredentialPattern(
        "passcode", "secret", rf"(?i)(?:{_WEAK_SECRET_NAMES}){_ASSIGNMENT}{_VALUE}"
    ),
    CredentialPattern(
        "user", "identifier", rf"(?i)(?:{_IDENTIFIER_NAMES}){_ASSIGNMENT}{_VALUE}"
    ),
    CredentialPattern("url", "endpoint", r"""(\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+)"""),
    CredentialPattern(
        "host", "endpoint", rf"(?i)(?:{_ENDPOINT_NAMES}){_ASSIGNMENT}{_VALUE}"
    ),
    CredentialPattern("paragraph", "boundary", r"(\n[\x20\t\r]*\n)"),
)

_SPAN = "struct<kind: string, start: bigint, end: bigint, linked: boolean>"


def _may_contain_secret(text: Column) -> Column:
    """Build a cheap prefilter that rejects most texts: a finding needs a long key-like token or a named secret."""
    has_named_secret = (text.contains(":") | text.contains("=")) & text.rlike(
        f"(?i)(?:{_SECRET_NAMES}|{_WEAK_SECRET_NAMES}){_ASSIGNMENT}"
    )
    # Listing the characters explicitly lets the regex use a lookup table, which is three times as fast as ranges.
    return (
        has_named_secret
        | text.contains("AKIA")
        | text.rlike(f"[{ascii_letters}{digits}+/]{{24,}}")
    )


def _extract_matches(rule_index: int, rule: CredentialPattern) -> Column:
    """Extract each match with its `stride`, the distance from the end of the previous match to its own end.

    Offsets are derived from strides because Spark has no function that returns the positions of all matches.
    """
    raw_matches = arrays_zip(
        regexp_extract_all("text", lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all("text", lit(rule.pattern), 1).alias("span"),
        split("text", rule.pattern).alias("before"),
    )

    def build_match_struct(match: Column, match_index: Column) -> Column:
        return struct(
            lit(rule_index).alias("part"),
            match_index.alias("place"),
            (length(match.before) + length(match.whole)).alias("stride"),
            (octet_length(match.before) + octet_length(match.whole)).alias(
                "byte_stride"
            ),
            length(match.span).alias("length"),
            length(match.whole).alias("whole_length"),
            octet_length(match.span).alias("byte_length"),
            match.span.rlike(rule.check).alias("passes"),
        )

    matches = transform(
        F.filter(raw_matches, lambda match: match.whole.isNotNull()), build_match_struct
    )
    return when(col("text").rlike(rule.pattern), matches).otherwise(array())


def _locate_matches(docs: DataFrame) -> DataFrame:
    """Return the matches in each distinct text with their code point and byte offsets and paragraph index (`scope`)."""
    candidates = docs.filter(_may_contain_secret(col("text"))).select(
        text_key("text").alias("content"), "text"
    )
    all_matches = inline(
        concat(
            *(
                _extract_matches(index, rule)
                for index, rule in enumerate(CREDENTIAL_PATTERNS)
            )
        )
    )
    matches = (
        candidates.select("content", all_matches).distinct().repartition("content")
    )
    rule_window = Window.partitionBy("content", "part").orderBy("place")
    end_offsets = {
        "end": F.sum("stride").over(rule_window),
        "byte_end": F.sum("byte_stride").over(rule_window),
    }
    rule_metadata = {
        name: lit([getattr(rule, name) for rule in CREDENTIAL_PATTERNS])[col("part")]
        for name in ("kind", "role", "weak")
    }
    located = matches.withColumns(end_offsets | rule_metadata).filter("passes")
    located = located.withColumns(
        {"start": expr("end - length"), "byte_start": expr("byte_end - byte_length")}
    )
    scoped = located.selectExpr(
        "* EXCEPT (place, stride, byte_stride, length, byte_length, passes)",
        "count_if(role = 'boundary') OVER (PARTITION BY content ORDER BY start) AS scope",
        "weak AND part > min(part) OVER (PARTITION BY content, start, end) AS repeats",
    )
    return materialize(
        scoped.filter("role != 'boundary' AND NOT repeats").drop("repeats")
    )


def _find_secret_spans(docs: DataFrame, reach: int) -> DataFrame:
    """Return all strong matches, plus weak matches with a complementary match within `reach` characters.

    The interval join is implemented as an equi-join on bins of `reach` characters. Spans of the same pattern do not
    overlap, so the number of matches per bin is bounded regardless of text length or match density.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    matches = _locate_matches(docs)

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = f"sequence((start - {margin}) div {reach}, (end + {margin}) div {reach})"
        return df.selectExpr("*", f"explode({bins}) AS stretch")

    join_condition = expr(
        "own.content = other.content AND own.scope = other.scope AND own.stretch = other.stretch"
        " AND (own.role = 'secret') != (other.role = 'secret')"
        f" AND other.start <= own.end + {reach} AND own.start <= other.end + {reach}"
    )
    weak_matches = explode_bins(matches.filter("weak"), reach).alias("own")
    linked = (
        weak_matches.join(
            explode_bins(matches, 0).alias("other"), join_condition, "semi"
        )
        .drop("stretch")
        .distinct()
    )
    return matches.filter("NOT weak").unionByName(linked)


def find_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, whole_matches: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and the `secrets` in its `text`, as spans with `kind`, `start`, `end` and `linked`.

    Spans are end-exclusive code point ranges, may overlap, and are sorted by start and then by `CREDENTIAL_PATTERNS`
    order. An assignment's span covers its value; with `whole_matches`, a strong match starts at the name instead. Null
    or empty texts have no spans, and long texts are scanned in full. Null ids and duplicate rows are preserved. Other
    columns are ignored, and empty input produces empty output.
    """
    findings = _find_secret_spans(docs, reach)
    if whole_matches:
        findings = findings.withColumn(
            "start", expr("if(weak, start, end - whole_length)")
        )
    sorted_spans = sort_array(
        collect_list(struct("start", "part", "kind", "end", "weak"))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(span.kind, span.start, span.end, span.weak).cast(_SPAN),
    )
    secrets_by_text = materialize(
        findings.groupBy("content").agg(spans.alias("secrets"))
    )
    scanned = lookup_join(
        docs.select("doc_id", text_key("text").alias("content")),
        secrets_by_text,
        ["content"],
        "left",
    )
    return scanned.select(
        "doc_id", coalesce("secrets", array().cast(f"array<{_SPAN}>")).alias("secrets")
    )


def _non_secret_ranges(docs: DataFrame, reach: int) -> DataFrame:
    """Return the byte ranges before, between and after the secrets of each distinct text that contains any."""
    preceding_rows = (
        Window.partitionBy("content")
        .orderBy("start", "part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_secret_spans(docs, reach).withColumn(
        "covered", F.max("byte_end").over(preceding_rows)
    )
    gap = "if(covered >= byte_start, NULL, struct(int(nvl(covered, 0)) AS start, int(byte_start) AS end))"
    trailing_gap = f"struct(int(max(byte_end)) AS start, {2**31 - 1} AS end)"
    return spans.groupBy("content").agg(
        expr(f"sort_array(collect_list({gap})) || array({trailing_gap}) AS gaps")
    )


def redact_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, mask: str = MASK
) -> DataFrame:
    """Replace each group of overlapping or adjacent `find_secrets` spans in `text` with a single `mask`.

    All rows and columns are preserved. Texts without secrets, including null and empty ones, are unchanged.
    """
    packed = pack_row(docs, content=text_key("text"))
    gaps = materialize(_non_secret_ranges(docs, reach))
    if fits_broadcast(gaps):
        with_gaps = broadcast_join(packed, gaps, ["content"], "left")
    else:
        is_candidate = coalesce(_may_contain_secret(col(ROW)["text"]), lit(False))
        candidates = salted_join(
            materialize(packed.filter(is_candidate)), gaps, ["content"], "left"
        )
        with_gaps = union_all([candidates, packed.filter(~is_candidate)])

    def extract_gaps(utf8: Column) -> Column:
        return transform(
            "gaps",
            lambda gap: substring(utf8, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )

    # Byte offsets allow random access, whereas character offsets require a scan from the start each time. The outer
    # transform casts the text to binary once for all its gaps.
    segments = transform(array(col(ROW)["text"].cast("binary")), extract_gaps)[0]
    return unpack_row(
        with_gaps,
        text=when(isnull("gaps"), col(ROW)["text"]).otherwise(
            array_join(segments, mask)
        ),
    )
