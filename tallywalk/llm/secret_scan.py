"""Secret detection with regex patterns and randomness tests, using only built-in DataFrame functions.

Keys look like uniform samples from an encoding's alphabet, while words and identifiers do not. Every
long run of key characters is tested against that null hypothesis in its inferred encoding, using
chi-squared tests on symbols and on character classes, a runs test and a serial-correlation test. The
p-values are combined with the Bonferroni correction. The tests gain power with length, so the
Benjamini-Hochberg procedure is applied separately per length bucket, over the distinct candidates in
the whole corpus. Rejected candidates are discarded as ordinary text, and the rest are reported.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    cbrt,
    coalesce,
    col,
    count_distinct,
    create_map,
    desc,
    exp,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    log10,
    log2,
    posexplode,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tallywalk.llm.corpus import bind_once, select_document_texts
from tallywalk.workspace import materialize

RANDOM_KIND = "random"
# Maps each kind to (regex, capture group of the secret, minimum secret length). The group must end the match.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    RANDOM_KIND: (r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
SECRET_KINDS = list(PATTERNS)

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
# Smallest alphabet first. A candidate that lacks a digit or a letter is treated as a word or a number,
# and is tested against a wide encoding.
NARROW_ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
}
WIDE_ENCODINGS = {
    "base62": _ALPHANUMERIC,
    "base64": "+/" + _ALPHANUMERIC,
    "base64url": "-_" + _ALPHANUMERIC,
    "mixed base64": "+/-_" + _ALPHANUMERIC,
}
CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")

# Formula 7.1.26 of Abramowitz and Stegun for the complementary error function.
ERFC_SCALE = 0.3275911
ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
# P-values are rounded up to a logarithmic grid, so that their ranks come from a bounded histogram.
LEVELS_PER_DECADE, DECADES = 100, 20


def _two_sided_p_value(z: Column) -> Column:
    def erfc(x: Column) -> Column:
        t = 1 / (1 + ERFC_SCALE * x)
        return sum(
            c * F.pow(t, power) for power, c in enumerate(ERFC_COEFFICIENTS, 1)
        ) * exp(-x * x)

    return bind_once(F.abs(z) / math.sqrt(2), erfc)


def _chi_squared_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the upper-tail p-value with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    z = (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    return bind_once(
        z,
        lambda z: when(z > 0, _two_sided_p_value(z) / 2).otherwise(
            1 - _two_sided_p_value(z) / 2
        ),
    )


def _count_characters(text: Column, characters: Column) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _detect_encoding(value: Column) -> Column:
    has_digit_and_letter = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    choices = [
        when(
            (translate(value, alphabet, "") == "")
            & (has_digit_and_letter | lit(name in WIDE_ENCODINGS)),
            name,
        )
        for name, alphabet in (NARROW_ENCODINGS | WIDE_ENCODINGS).items()
    ]
    return coalesce(*choices)


def add_randomness_tests(candidates: DataFrame) -> DataFrame:
    """Add ``encoding``, a p-value per test and the combined ``p_value`` for the runs of key characters in ``value``."""
    alphabets = create_map(
        *(lit(x) for pair in (NARROW_ENCODINGS | WIDE_ENCODINGS).items() for x in pair)
    )
    value = col("value")
    alphabet = col("_alphabet")
    symbols = col("_symbols")
    n = length(value).cast("double")
    k = length(alphabet).cast("double")

    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    squared_counts = transform(
        split(alphabet, ""), lambda c: F.pow(n - length(replace(value, c, lit(""))), 2)
    )
    classes = array(
        *(
            struct(
                _count_characters(value, c).alias("n"),
                _count_characters(alphabet, c).alias("k"),
            )
            for c in CHARACTER_CLASSES
        )
    )
    classes = F.filter(classes, lambda char_class: char_class["k"] > 0)
    class_squares = transform(
        classes, lambda char_class: F.pow(char_class["n"], 2) / char_class["k"]
    )
    centered_symbols = transform(
        split(value, ""), lambda c: position(c, alphabet) - (k + 1) / 2
    )
    lag_products = zip_with(
        F.slice(symbols, 1, n.cast("int") - 1),
        F.slice(symbols, 2, n.cast("int") - 1),
        lambda a, b: a * b,
    )
    sign_changes = size(F.filter(lag_products, lambda product: product < 0))
    p_values = {
        "p_symbols": _chi_squared_p_value(sum_array(squared_counts) * k / n - n, k - 1),
        "p_classes": _chi_squared_p_value(
            sum_array(class_squares) * k / n - n, size(classes) - 1
        ),
        "p_runs": _two_sided_p_value((2 * sign_changes - (n - 1)) / sqrt(n - 1)),
        "p_serial": _two_sided_p_value(
            sum_array(lag_products) / ((k * k - 1) / 12 * sqrt(n - 1))
        ),
    }
    return (
        candidates.withColumn("encoding", _detect_encoding(value))
        .withColumn("_alphabet", alphabets[col("encoding")])
        .withColumn("_symbols", centered_symbols)
        .withColumns(p_values)
        .withColumn("p_value", least(least(*p_values) * len(p_values), lit(1.0)))
        .drop("_alphabet", "_symbols")
    )


def filter_not_rejected(tested: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the rows whose ``p_value`` the Benjamini-Hochberg procedure does not reject in their length bucket."""
    level = floor(-log10(greatest("p_value", lit(10.0**-DECADES))) * LEVELS_PER_DECADE)
    bucketed = tested.withColumns(
        {"_band": floor(log2(length("value"))), "_level": level}
    )
    histogram = bucketed.groupBy("_band", "_level").agg(
        count_distinct("value").alias("count")
    )
    band_window = Window.partitionBy("_band")
    cumulative_fraction = F.sum("count").over(
        band_window.orderBy(desc("_level"))
    ) / F.sum("count").over(band_window)
    is_rejected = (
        F.pow(10, -col("_level") / LEVELS_PER_DECADE)
        <= false_discovery_rate * cumulative_fraction
    )
    rejected = histogram.withColumn("rejects", is_rejected).filter("rejects")
    # Safe to broadcast: one row per power of two up to the longest string, so at most 31 rows.
    thresholds = broadcast(
        rejected.groupBy("_band").agg(F.min("_level").alias("_limit"))
    )
    not_rejected = bucketed.join(thresholds, "_band", "left").filter(
        col("_limit").isNull() | (col("_level") < col("_limit"))
    )
    return not_rejected.select(*tested.columns)


def _find_pattern_matches(texts: DataFrame) -> DataFrame:
    """Return ``doc_id, kind, start, secret_start, end, value`` for each leftmost non-overlapping match.

    Matches below their kind's minimum secret length are dropped. Spark's regex extraction functions
    do not return offsets, so each end offset is a running sum of gap and match lengths.
    """
    text = col("text")

    def extract_matches(kind: str) -> Column:
        pattern, group, _ = PATTERNS[kind]

        def build_match_structs(full_matches: Column) -> Column:
            gaps = F.slice(split(text, pattern), 1, size(full_matches))
            return zip_with(
                gaps,
                full_matches,
                lambda gap, full_match: struct(
                    lit(kind).alias("kind"),
                    (length(gap) + length(full_match)).alias("advance"),
                    length(full_match).alias("width"),
                    regexp_extract(full_match, pattern, group).alias("value"),
                ),
            )

        return bind_once(
            regexp_extract_all(text, lit(pattern), 0),
            lambda full_matches: when(
                size(full_matches) > 0, build_match_structs(full_matches)
            ),
        )

    matches = texts.select(
        "doc_id",
        posexplode(
            flatten(array_compact(array(*map(extract_matches, SECRET_KINDS))))
        ).alias("order", "match"),
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("order"))
    min_lengths = create_map(
        *(
            lit(x)
            for kind, (_, _, min_length) in PATTERNS.items()
            for x in (kind, min_length)
        )
    )
    with_offsets = matches.select("doc_id", "order", "match.*").withColumn("end", end)
    return with_offsets.filter(length("value") >= min_lengths[col("kind")]).select(
        "doc_id",
        "kind",
        (col("end") - col("width")).alias("start"),
        (col("end") - length("value")).alias("secret_start"),
        "end",
        "value",
    )


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return ``doc_id, kind, start, secret_start, end, encoding, p_value`` for each finding.

    Offsets are in code points, ``end`` is exclusive, and a span covers the full match. For an assignment,
    ``start`` points at the keyword and ``secret_start`` at the value; otherwise the two are equal.
    Pattern-based findings are always kept and may overlap. Findings of kind ``random`` are added unless
    a pattern-based finding encloses them, and only they have an encoding and a p-value. Of the candidates
    discarded as text, at most about ``false_discovery_rate`` are actually random. The secret values
    themselves are not returned. Null and empty texts have no findings. Null and duplicate ids follow
    the package-wide convention, and other columns are ignored.
    """
    matches = materialize(_find_pattern_matches(select_document_texts(docs)))
    is_random = col("kind") == RANDOM_KIND
    tested = materialize(
        add_randomness_tests(matches.filter(is_random)).select(
            *matches.columns, "encoding", "p_value"
        )
    )
    findings = matches.filter(~is_random).unionByName(
        filter_not_rejected(tested, false_discovery_rate), allowMissingColumns=True
    )
    max_pattern_end = F.max(when(~is_random, col("end"))).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    is_enclosed = is_random & (coalesce(max_pattern_end, lit(0)) >= col("end"))
    return (
        findings.withColumn("enclosed", is_enclosed)
        .filter("NOT enclosed")
        .drop("enclosed", "value")
    )
