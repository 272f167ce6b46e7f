"""Column expressions that parse a lab value and classify it against a reference range.

There are two rule sets. The strict rules accept decimal commas and capitalized words and mark
everything else invalid. The lenient rules ignore case and pass unparseable text through as the
verdict. Both classify a word by its first letter, which misclassifies words such as `Обнаружено`
("detected"); pass a vocabulary of longer prefixes to avoid that.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdict labels as stored and shown in reports.
POSITIVE = "Положительный"
NEGATIVE = "Отрицательный"
LOW = "Понижен"
HIGH = "Повышен"
NORMAL = "Норма"
INVALID = "Некорректное значение"

ABNORMAL = (HIGH, LOW, POSITIVE)
HEALTHY = (NORMAL, NEGATIVE)

# A vocabulary maps each verdict to the lowercase prefixes that match it.
Vocabulary = Mapping[str, Sequence[str]]
FIRST_LETTER_VOCABULARY: Vocabulary = {POSITIVE: ("п", "+"), NEGATIVE: ("о", "-")}
WORD_STEM_VOCABULARY: Vocabulary = {
    POSITIVE: ("пол", "обнаруж", "выявл", "+"),
    NEGATIVE: ("отр", "не обнаруж", "не выявл", "-"),
}

# Placeholder for an empty cell.
BLANK_TEXT = "nan"


def value_to_text(cell: Column) -> Column:
    """Cast a cell of any type to string, replacing null with `nan`."""
    return F.coalesce(cell.cast("string"), F.lit(BLANK_TEXT))


def normalize_decimal_separator(text: Column) -> Column:
    """Replace every comma with a decimal point."""
    return F.replace(text, F.lit(","), F.lit("."))


def normalize_strict(text: Column) -> Column:
    """Map text starting with uppercase Cyrillic `П` to `+` and `О` to `-`; leave other text unchanged."""
    return (
        F.when(text.startswith("П"), "+")
        .when(text.startswith("О"), "-")
        .otherwise(text)
    )


def match_verdict_prefix(
    lower_text: Column, vocabulary: Vocabulary = FIRST_LETTER_VOCABULARY
) -> Column:
    """Return the verdict for the longest prefix matching the lowercase text, or null if none matches."""
    entries = [
        (prefix.lower(), verdict)
        for verdict, prefixes in vocabulary.items()
        for prefix in prefixes
    ]
    entries.sort(key=lambda entry: -len(entry[0]))
    matches = [
        F.when(lower_text.startswith(prefix), verdict) for prefix, verdict in entries
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def normalize_lenient(
    text: Column, vocabulary: Vocabulary = FIRST_LETTER_VOCABULARY
) -> Column:
    """Map text to a verdict by case-insensitive prefix match, falling back to the lowercased text."""
    lower_text = F.lower(text)
    return F.coalesce(match_verdict_prefix(lower_text, vocabulary), lower_text)


def is_numeric_strict(text: Column) -> Column:
    """Check whether the text contains only ASCII digits and dots. `1.2.3` passes but parses to null."""
    return text.rlike(r"^[0-9.]+\z")


def is_numeric_lenient(text: Column) -> Column:
    """Check whether the text is one or more ASCII digits with at most one dot in any position."""
    return text.rlike(r"^(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z")


def to_measurement(
    text: Column, is_numeric: Callable[[Column], Column] = is_numeric_strict
) -> Column:
    """Cast text to double, or return null. The guard rejects `nan`, `1e3` and `5d`, which the cast would accept."""
    return F.when(is_numeric(text), text.try_cast("double"))


def parse_measurement_strict(raw_value: Column) -> Column:
    """Parse a raw value as a number with a decimal point or comma, or return null."""
    return to_measurement(normalize_decimal_separator(raw_value))


def is_valid_strict(raw_value: Column) -> Column:
    """Check whether a raw value is valid under the strict rules. Never returns null."""
    text = value_to_text(raw_value)
    return normalize_strict(text).isin("+", "-") | is_numeric_lenient(
        normalize_decimal_separator(text)
    )


def classify_strict(
    value: Column, low: Column, high: Column, measurement: Column | None = None
) -> Column:
    """Classify a normalized value under the strict rules. Bounds are inclusive; null means unbounded.

    Pass `measurement` if it is already available as a column, to avoid parsing the text again.
    """
    number = to_measurement(value) if measurement is None else measurement
    return (
        F.when(value == "+", POSITIVE)
        .when(value == "-", NEGATIVE)
        .when(number.isNull(), INVALID)
        .when(number < low, LOW)
        .when(number > high, HIGH)
        .otherwise(NORMAL)
    )


def classify_lenient(
    value: Column, low: Column, high: Column, measurement: Column | None = None
) -> Column:
    """Classify a normalized value under the lenient rules. Non-numeric text is returned unchanged.

    A number is normal only if it lies between two non-null bounds. If it violates neither bound but
    one is null, the verdict is null.
    """
    number = (
        to_measurement(value, is_numeric_lenient)
        if measurement is None
        else measurement
    )
    return (
        F.when(number.isNull(), value)
        .when(number > high, HIGH)
        .when(number < low, LOW)
        .when(low.isNotNull() & high.isNotNull(), NORMAL)
    )


def is_abnormal(verdict: Column) -> Column:
    """Check whether a verdict is high, low or positive, and should therefore be reported."""
    return verdict.isin(*ABNORMAL)


def is_bad_lenient(verdict: Column) -> Column:
    """Check whether the lenient rules count a verdict as abnormal. Unparseable text and null both count."""
    return verdict.isNull() | ~verdict.isin(*HEALTHY)
