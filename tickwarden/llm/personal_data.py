"""Detect personal data (PII) by bootstrapping from seeds, using only DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers can be recognized by their format and serve as seeds.
Every identifier-like *mention* in the corpus links its *instance* (the string itself) to *patterns* (the surrounding
words). Confidence is then propagated iteratively over this bipartite graph: a pattern is scored by the distinct
instances it surrounds, and an instance by its best reliable pattern. For example, "call me on <phone>" yields a
pattern that detects a local number without a country code, and that number can in turn support further patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from tickwarden.llm.corpus import KEY_COLUMNS, join_by_key, select_with_key, store
from tickwarden.llm.spans import bind_once, map_matches, replace_spans

PII_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Seed regexes. The lookbehinds and possessive quantifiers do not change what matches.
# They keep matching linear on long runs of characters and prevent stack overflows.
_PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_REQUIRED_CHARACTER = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Matches a phone number, grouped digits, or a token of at least seven characters containing a digit or an at sign.
_MENTION = (
    r"(?<![\p{L}\w@.%+-])(?:\+[0-9][ ().0-9-]{4,}[0-9]"
    r"|(?=[0-9][ 0-9-]{5}[ -]?[0-9])[0-9]++(?:[ -][0-9]++)++"
    r"|(?=[A-Za-z._%+-]*+[0-9@])\w[\w@.%+-]{5,}\w)"
)
# Dates and amounts look like identifiers and appear in the same contexts, but are not PII.
_NON_PII_REGEX = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2})?|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]+\.[0-9]+)$"
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern bootstrapping.

    A pattern's confidence is ``support / (support + negative_evidence + doubt)``, where ``doubt`` is a smoothing
    constant. Each distinct instance adds its belief score to the support. The remainder counts as negative evidence:
    at full weight if the instance is known not to be PII, and at ``unknown_weight`` otherwise. An instance inherits
    ``decay`` times its pattern's confidence, so scores decrease with distance from a seed.
    """

    iterations: int = 3
    min_confidence: float = 0.75
    doubt: float = 2.0
    unknown_weight: float = 0.5
    decay: float = 0.95


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _has_valid_digit_count(kind: str, match: Column) -> Column:
    min_digits, max_digits = {"card": (14, 19), "phone": (10, 15)}.get(
        kind, (None, None)
    )
    return (
        length(_extract_digits(match)).between(min_digits, max_digits)
        if min_digits
        else lit(True)
    )


def _is_valid(kind: str, match: Column) -> Column:
    checks = {
        "ip": match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": _passes_luhn(_extract_digits(match)),
    }
    return when(_has_valid_digit_count(kind, match), checks.get(kind, True)).otherwise(
        False
    )


def _make_span(kind: str, start: Column, end: Column) -> Column:
    """Build a span struct that sorts by start position, then by kind in ``PII_KINDS`` order."""
    rank = lit([*PII_KINDS, DISCOVERED_KIND].index(kind)).alias("rank")
    return struct(start.alias("start"), rank, end.alias("end"), lit(kind).alias("kind"))


def _seed_spans(text: Column, kind: str) -> Column:
    def make_span_if_valid(match: Column, start: Column, *_: Column) -> Column:
        return when(
            _is_valid(kind, match), _make_span(kind, start, start + length(match))
        )

    candidate_text = when(text.contains(_REQUIRED_CHARACTER[kind]), text).otherwise("")
    return array_compact(
        map_matches(candidate_text, _PII_REGEXES[kind], make_span_if_valid)
    )


def _make_mention(
    match: Column, start: Column, before: Column, after: Column
) -> Column:
    """Build a mention struct whose ``verdict`` is true for a seed, false for known non-PII, and null if unknown."""
    verdict = when(match.rlike(_NON_PII_REGEX), False)
    for kind in PII_KINDS:
        verdict = verdict.when(
            match.rlike(f"^(?:{_PII_REGEXES[kind]})$")
            & _has_valid_digit_count(kind, match),
            _is_valid(kind, match),
        )
    return struct(
        start.alias("start"),
        (start + length(match)).alias("end"),
        xxhash64(lower(match)).alias("instance"),
        verdict.alias("verdict"),
        _context_patterns(before, after).alias("patterns"),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's same-line context patterns: one word before, two words before, and one word on each side."""

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(
            regexp_replace(lower(context), "[0-9]+", "0"), lit(r"\S+"), 0
        )

    def build_patterns(left_words: Column, next_word: Column) -> Column:
        prev_word = try_element_at(left_words, lit(-1))
        slot = lit(" _")
        bigram = concat(try_element_at(left_words, lit(-2)), lit(" "), prev_word, slot)
        return array_compact(
            array(
                concat(prev_word, slot),
                bigram,
                concat(prev_word, slot, lit(" "), next_word),
            )
        )

    left_words = tokenize(
        substring_index(right(before, lit(_CONTEXT_CHARACTERS)), "\n", -1)
    )
    next_word = get(
        tokenize(substring_index(left(after, lit(_CONTEXT_CHARACTERS)), "\n", 1)), 0
    )
    return bind_once(left_words, lambda words: build_patterns(words, next_word))


def _may_contain_pii(text: Column) -> Column:
    return coalesce(text.rlike("[0-9@]"), lit(False))


def _scan(documents: DataFrame) -> DataFrame:
    """Extract the ``seeds`` and ``mentions`` of every text in a single pass."""

    def scan_text(text: Column) -> Column:
        seeds = sort_array(concat(*(_seed_spans(text, kind) for kind in PII_KINDS)))
        return struct(
            seeds.alias("seeds"),
            map_matches(text, _MENTION, _make_mention).alias("mentions"),
        )

    candidate_text = when(_may_contain_pii(col("text")), col("text")).otherwise("")
    return store(
        select_with_key(documents).select(
            *KEY_COLUMNS, "doc_id", inline(transform(array(candidate_text), scan_text))
        )
    )


def _explode_mention_patterns(scanned: DataFrame) -> DataFrame:
    mentions = scanned.select(*KEY_COLUMNS, inline("mentions"))
    return mentions.withColumn("pattern", explode("patterns"))


def _reliable_patterns(scanned: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Score patterns iteratively and return those that meet ``min_confidence``.

    Each (pattern, instance) pair counts once, so duplicates and boilerplate cannot inflate their own scores.
    """
    graph = store(
        _explode_mention_patterns(scanned)
        .select("pattern", "instance", "verdict")
        .distinct()
    )

    def score_patterns(edges: DataFrame) -> DataFrame:
        belief = coalesce(col("verdict").cast("double"), "belief", lit(0.0)).cast(
            "decimal(7, 6)"
        )
        support = F.sum(belief).cast("double")
        n_negatives = count_if(~col("verdict"))
        negative_evidence = n_negatives + settings.unknown_weight * (
            count("*") - n_negatives - support
        )
        confidence = support / (support + negative_evidence + settings.doubt)
        scores = edges.groupBy("pattern").agg(
            confidence.alias("confidence"), count("*").alias("instances")
        )
        return store(scores.filter(col("confidence") >= settings.min_confidence))

    patterns = score_patterns(graph.withColumn("belief", lit(0.0)))
    for _ in range(settings.iterations - 1):
        matched_edges = graph.filter(col("verdict").isNull()).join(patterns, "pattern")
        beliefs = store(
            matched_edges.groupBy("instance").agg(
                (settings.decay * F.max("confidence")).alias("belief")
            )
        )
        if beliefs.isEmpty():
            break
        patterns = score_patterns(graph.join(beliefs, "instance", "left"))
    return patterns


def _with_spans(documents: DataFrame, settings: BootstrapSettings) -> DataFrame:
    scanned = _scan(documents)
    unlabeled_edges = _explode_mention_patterns(scanned).filter(col("verdict").isNull())
    discovered = unlabeled_edges.join(
        _reliable_patterns(scanned, settings), "pattern", "left_semi"
    )
    discovered_spans = discovered.groupBy(*KEY_COLUMNS).agg(
        collect_set(_make_span(DISCOVERED_KIND, col("start"), col("end"))).alias(
            "added"
        )
    )
    sorted_spans = sort_array(concat("seeds", coalesce("added", array())))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return scanned.join(store(discovered_spans), KEY_COLUMNS, "left").select(
        *KEY_COLUMNS, "doc_id", spans.alias("spans")
    )


def learn_patterns(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each reliable context ``pattern`` with its ``confidence`` and ``instances`` count, for review."""
    return _reliable_patterns(_scan(documents), settings)


def find_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) for every row, including duplicates.

    Offsets are in code points and ``end`` is exclusive. Seeds are the leftmost matches for each of ``PII_KINDS`` that
    pass validation: octets up to 255 for IPs, 14 to 19 digits with a valid Luhn checksum for cards, and 10 to 15 digits
    for phones. Spans found by reliable patterns have the kind ``identifier``. Spans of different kinds may overlap,
    and ties on ``start`` follow the order of the kinds. A null or empty text has no spans, a null id stays null, and
    other columns are ignored.
    """
    return _with_spans(documents, settings).select("doc_id", "spans")


def redact_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. A null text stays null.

    Texts without a digit or an at sign cannot contain a span, so they pass through without a shuffle.
    """
    pii_df = _with_spans(documents, settings).filter(size("spans") > 0)
    spans = store(pii_df.select(*KEY_COLUMNS, "spans").dropDuplicates(KEY_COLUMNS))
    is_candidate = _may_contain_pii(documents["text"])
    redacted_text = replace_spans(
        documents["text"],
        spans["spans"],
        lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
    )
    joined = join_by_key(documents.filter(is_candidate), spans, "left")
    redacted_df = joined.withColumn(
        "text",
        when(spans["spans"].isNull(), documents["text"]).otherwise(redacted_text),
    )
    return documents.filter(~is_candidate).union(
        redacted_df.drop(*(spans[name] for name in spans.columns))
    )
