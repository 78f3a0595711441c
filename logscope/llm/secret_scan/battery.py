"""Statistical tests of whether a token is uniformly random over its encoding's alphabet.

Generated keys pass. Words, identifiers, paths and counters fail, with p-values near zero.
"""

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from logscope.functions.constants import struct_array_literal
from logscope.llm.secret_scan.spans import let


class Encoding(NamedTuple):
    """An encoding's detection regex and its alphabet, grouped into character classes."""

    name: str
    pattern: str
    classes: list[str]


# The first match wins, so a letters-only token is tested against a full alphabet and fails.
ENCODINGS = (
    Encoding("hex", "[0-9a-f]+", [digits, "abcdef"]),
    Encoding("hex", "[0-9A-F]+", [digits, "ABCDEF"]),
    Encoding("base32", "(?=.*[2-7])[A-Z2-7]+", [ascii_uppercase, "234567"]),
    Encoding("base36", "(?=.*[0-9])[0-9a-z]+", [digits, ascii_lowercase]),
    Encoding("base36", "(?=.*[0-9])[0-9A-Z]+", [digits, ascii_uppercase]),
    Encoding("base62", "[A-Za-z0-9]+", [ascii_uppercase, ascii_lowercase, digits]),
    Encoding(
        "base64", "[A-Za-z0-9+/]+", [ascii_uppercase, ascii_lowercase, digits, "+/"]
    ),
    Encoding(
        "base64url", "[A-Za-z0-9_-]+", [ascii_uppercase, ascii_lowercase, digits, "-_"]
    ),
)

# The four tests are correlated, so Fisher's statistic has a higher variance than chi-squared with 8
# degrees of freedom. This factor scales it to approximately chi-squared with 6 (Brown's method).
BROWN_SCALE = 0.75
MAX_Z = 12.0


def detect_encoding(token: Column) -> Column:
    """Return the narrowest encoding that matches the token as a struct, or null if none does."""
    encodings = struct_array_literal(
        ENCODINGS, "name string, pattern string, classes array<string>"
    )
    match_indices = [
        F.when(token.rlike(f"^{encoding.pattern}$"), i)
        for i, encoding in enumerate(ENCODINGS)
    ]
    return F.get(encodings, F.coalesce(*match_indices))


def battery_z_scores(token: Column, classes: Column) -> Column:
    """Return a struct of test statistics, each roughly standard normal for a random token.

    symbols, classes: chi-squared tests of symbol and character class frequencies.
    runs: how often adjacent symbols fall in different halves of the alphabet.
    serial: the lag-1 autocorrelation of the symbols' alphabet positions.
    """

    def compute_statistics(encoded: Column) -> Column:
        codes = encoded["codes"]
        alphabet_size = encoded["size"]
        return F.struct(
            _symbol_uniformity(codes, alphabet_size).alias("symbols"),
            _class_uniformity(token, classes, alphabet_size).alias("classes"),
            _runs_test(codes, alphabet_size).alias("runs"),
            _serial_correlation(codes, alphabet_size).alias("serial"),
        )

    def encode_token(alphabet: Column) -> Column:
        codes = F.transform(
            F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
        )
        return F.struct(codes.alias("codes"), F.length(alphabet).alias("size"))

    return let(let(F.array_join(classes, ""), encode_token), compute_statistics)


def randomness_p_value(token: Column, classes: Column) -> Column:
    """Return the tests' combined p-value, which is roughly uniform on [0, 1] for random tokens."""

    def compute_half_statistic(z: Column) -> Column:
        one_sided = [_upper_tail(z[name]) for name in ("symbols", "classes")]
        two_sided = [2 * _upper_tail(F.abs(z[name])) for name in ("runs", "serial")]
        return -BROWN_SCALE * sum(map(F.ln, one_sided + two_sided))

    half_statistic = let(battery_z_scores(token, classes), compute_half_statistic)
    combined_p_value = let(half_statistic, lambda x: F.exp(-x) * (1 + x + x * x / 2))
    return F.least(combined_p_value, _single_class_probability(token, classes))


def _single_class_probability(token: Column, classes: Column) -> Column:
    """Return the exact probability that all symbols after the first share a character class.

    Return null if this token's symbols do not. This catches short words and numbers, which would
    occasionally pass the approximate tests.
    """
    alphabet_size = F.length(F.array_join(classes, ""))
    suffix = F.substr(token, F.lit(2))
    probabilities = F.transform(
        classes,
        lambda char_class: (F.length(char_class) / alphabet_size) ** F.length(suffix),
    )
    return F.when(
        F.exists(classes, lambda char_class: F.btrim(suffix, char_class) == ""),
        _array_sum(probabilities),
    )


def _symbol_uniformity(codes: Column, alphabet_size: Column) -> Column:
    def accumulate_squares(acc: Column, code: Column) -> Column:
        run_length = F.when(acc[0] == code, acc[1]).otherwise(0)
        return F.array(code, run_length + 1, acc[2] + 2 * run_length + 1)

    # The accumulator is [previous code, its run length, sum of squared counts].
    sum_squares = F.aggregate(
        F.sort_array(codes), F.lit([-1, 0, 0]).cast("array<long>"), accumulate_squares
    )[2]
    return _chi_squared_z(
        alphabet_size * sum_squares / F.size(codes) - F.size(codes), alphabet_size - 1
    )


def _class_uniformity(token: Column, classes: Column, alphabet_size: Column) -> Column:
    def chi_squared_term(char_class: Column) -> Column:
        observed = F.size(
            F.filter(F.split(token, ""), lambda symbol: char_class.contains(symbol))
        )
        expected = F.length(char_class) / alphabet_size * F.length(token)
        return (observed - expected) ** 2 / expected

    return _chi_squared_z(
        _array_sum(F.transform(classes, chi_squared_term)), F.size(classes) - 1
    )


def _runs_test(codes: Column, alphabet_size: Column) -> Column:
    return _lag_one_z_score(
        F.transform(codes, lambda code: F.signum(code - (alphabet_size - 1) / 2))
    )


def _serial_correlation(codes: Column, alphabet_size: Column) -> Column:
    stddev = F.sqrt((alphabet_size * alphabet_size - 1) / 12)
    return _lag_one_z_score(
        F.transform(codes, lambda code: (code - (alphabet_size - 1) / 2) / stddev)
    )


def _lag_one_z_score(standardized: Column) -> Column:
    def z_score(values: Column) -> Column:
        num_pairs = F.size(values) - 1
        left_values = F.slice(values, 1, num_pairs)
        right_values = F.slice(values, 2, num_pairs)
        products = F.zip_with(
            left_values, right_values, lambda left, right: left * right
        )
        return _array_sum(products) / F.sqrt(num_pairs)

    return let(standardized, z_score)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _chi_squared_z(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score (Wilson-Hilferty cube-root approximation)."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _upper_tail(z: Column) -> Column:
    """Approximate the normal survival function to within 0.0002 (Bowling et al.'s logistic fit)."""
    z = F.least(z, F.lit(MAX_Z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z**3))
