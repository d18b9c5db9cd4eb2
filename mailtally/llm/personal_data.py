"""Detect and mask personal data (PII) using only Spark built-in functions.

Strict regexes detect emails, IP addresses, card numbers and phone numbers. These matches, any
caller-supplied entities and a few cues such as ``password=`` seed bootstrapping over the contexts
of all identifier-like strings, which discovers identifiers in formats the regexes do not cover. A
discovered identifier is then flagged wherever it occurs, regardless of context.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from mailtally.llm.bootstrapping import BootstrapSettings, bootstrap
from mailtally.llm.spans import SPANS_TYPE, let, matches, replace_spans
from mailtally.workspace import materialize


@dataclass(frozen=True)
class PiiDetector:
    """A regex, a cheap prefilter (``trace``) to skip texts that cannot match, and a match validator."""

    pattern: str
    trace: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return F.ascii(when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_digits(value), passes_luhn)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long
# runs. They do not change what is matched.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}"

KINDS = {
    "email": PiiDetector(_EMAIL, "@", lambda value: lit(True)),
    "ip": PiiDetector(_IP, r"\.[0-9]++\.[0-9]", lambda value: value.rlike(_OCTETS)),
    "card": PiiDetector(r"[0-9](?:[ -]?[0-9])++", "[0-9][0-9 -]{12}", _is_card),
    "phone": PiiDetector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_digits(value)).between(9, 15),
    ),
}

# Candidate identifiers. Phone and card numbers have stricter boundaries than above, so adjacent
# numbers match separately. The last alternative matches any token with a digit, "_" or "@".
_CANDIDATE = "|".join(
    (
        _EMAIL,
        _IP,
        r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?!\.?[0-9])",
        r"(?<![\w@])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w@])",
        r"(?<![\w@./-])(?=[A-Za-z./-]*+[0-9_@])[\w@]++"
        r"(?:[./-][\w@]++|(?<=[0-9]) [0-9]{2,7}+(?!\.?\w))*+",
    )
)
_CANDIDATE_PREFILTER = "[0-9_@]"
MIN_IDENTIFIER_CHARS = 6

# Keywords that indicate a secret when followed by "=" or ":".
_SECRET_CUE = r"^\w*(password|passwd|secret|token|api_?key|access_?key) [=:] _\z"
_CUE_CONFIDENCE = 0.9

_CANDIDATES_TYPE = (
    "array<struct<kind:string,start:int,end:int,value:string,patterns:array<string>>>"
)


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, strict regex matches (``base``) and all detected ``spans``.

    Both arrays are sorted by kind (``KINDS`` order, then name), then by start. ``known`` supplies
    optional seed entities as ``value`` and ``kind`` columns. Null or empty text has no spans.
    Every row gets a result, even with a null or duplicate id, and other columns are ignored.
    """
    return _spans_by_row(docs, known, settings).drop("row_key")


def mask_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``, keeping all rows and columns.

    Null texts stay null. Texts that do not match the candidate prefilter are never shuffled.
    """
    may_contain_pii = coalesce(docs["text"].rlike(_CANDIDATE_PREFILTER), lit(False))
    candidate_docs = docs.filter(may_contain_pii)
    detections = _spans_by_row(candidate_docs, known, settings).filter(
        size("spans") > 0
    )
    detections = materialize(detections.select("row_key", "spans").distinct())
    masked = replace_spans(docs["text"], detections["spans"]).alias("text")
    columns = [
        masked if name == "text" else docs[_quote_identifier(name)]
        for name in docs.columns
    ]
    joined = candidate_docs.join(
        detections, _row_key(docs) == detections["row_key"], "left"
    )
    return docs.filter(~may_contain_pii).union(joined.select(columns))


def base_spans(text: Column) -> Column:
    """Return the strict regex matches that pass validation. Spans of different kinds may overlap."""

    def detect_spans(kind: str, detector: PiiDetector) -> Column:
        valid = F.filter(
            matches(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        spans = transform(valid, lambda match: _span(lit(kind), match))
        return when(text.rlike(detector.trace), spans).otherwise(_empty_spans())

    return concat(*(detect_spans(kind, detector) for kind, detector in KINDS.items()))


def _spans_by_row(
    docs: DataFrame, known: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    text = col("text").cast("string")
    scan_result = struct(
        base_spans(text).alias("base"), _extract_candidates(text).alias("candidates")
    )
    scanned = materialize(
        docs.select(
            "doc_id",
            _row_key(docs).alias("row_key"),
            when(text.rlike(_CANDIDATE_PREFILTER), scan_result).alias("finds"),
        )
    )
    mentions = scanned.select("row_key", inline("finds.candidates"))
    edges = mentions.select("value", explode("patterns").alias("pattern"))
    seeds = mentions.select("value", "kind")
    if known is not None:
        seeds = seeds.union(known.select("value", "kind"))
    cues = edges.filter(col("pattern").rlike(_SECRET_CUE)).select(
        "pattern", lit("secret").alias("kind"), lit(_CUE_CONFIDENCE).alias("confidence")
    )
    seeds = seeds.dropna().withColumn("confidence", lit(1.0))
    entities = bootstrap(edges, seeds, cues, settings)[1].select("value", "kind")
    if known is not None:
        entities = entities.union(known.select("value", "kind").dropna())

    learned_spans = (
        mentions.filter("kind IS NULL")
        .drop("kind")
        .join(entities, "value")
        .groupBy("row_key")
        .agg(collect_set(struct("kind", "start", "end")).alias("learned"))
    )
    validated = F.filter(
        "finds.candidates", lambda candidate: candidate["kind"].isNotNull()
    )
    base = coalesce("finds.base", _empty_spans())
    spans = concat(
        base,
        coalesce(
            transform(validated, lambda match: _span(match["kind"], match)),
            _empty_spans(),
        ),
        coalesce("learned", _empty_spans()),
    )
    return scanned.join(learned_spans, "row_key", "left").select(
        "row_key",
        "doc_id",
        base.alias("base"),
        _sort_distinct_spans(spans).alias("spans"),
    )


def _extract_candidates(text: Column) -> Column:
    """Extract candidate identifiers with context patterns, and a kind if a strict detector matches."""

    def build_candidate(match: Column) -> Column:
        value = match["value"]
        kinds = (
            when(
                value.rlike(rf"^{detector.pattern}\z") & detector.is_valid(value), kind
            )
            for kind, detector in KINDS.items()
        )
        patterns = _context_patterns(match["before"], match["after"])
        return struct(coalesce(*kinds), match["start"], match["end"], value, patterns)

    candidate_matches = F.filter(
        matches(text, _CANDIDATE),
        lambda match: length(match["value"]) >= MIN_IDENTIFIER_CHARS,
    )
    return transform(candidate_matches, build_candidate).cast(_CANDIDATES_TYPE)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the two tokens before, around and after a mention, e.g. ``me at _``."""

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"[\p{L}\p{N}_]++|[=:#]"), 0)

    def build_patterns(contexts: Column) -> Column:
        far_left, left = (try_element_at(contexts[0], lit(i)) for i in (-2, -1))
        right, far_right = (try_element_at(contexts[1], lit(i)) for i in (1, 2))
        return array_compact(
            array(
                concat(far_left, lit(" "), left, lit(" _")),
                concat(left, lit(" _ "), right),
                concat(lit("_ "), right, lit(" "), far_right),
            )
        )

    return let(array(tokenize(before), tokenize(after)), build_patterns)


def _sort_distinct_spans(spans: Column) -> Column:
    """Sort spans by kind and start, and remove duplicates."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = array_position(array(*map(lit, KINDS), span["kind"]), span["kind"])
        return struct(kind_rank.alias("place"), span.alias("span"))

    def deduplicate(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        )

    return let(sort_array(transform(spans, with_sort_key))["span"], deduplicate)


def _span(kind: Column, match: Column) -> Column:
    return struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def _empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def _row_key(docs: DataFrame) -> Column:
    return struct(docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("hash"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
