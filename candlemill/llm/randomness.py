"""Statistical randomness tests for strings, implemented as column expressions.

Each test's null hypothesis is that the characters are independent and uniform over the alphabet of
the string's encoding. A small p-value therefore indicates a non-random string.
"""

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    cbrt,
    coalesce,
    exp,
    greatest,
    length,
    lit,
    log,
    replace,
    sequence,
    size,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
)

from candlemill.llm.expressions import let, array_sum

# The RFC 4648 and base62 alphabets, smallest first, with characters ordered by encoded value.
ALPHABETS = {
    "hex": digits + "abcdef",
    "base16": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_CHAR_CLASSES = [ascii_uppercase, ascii_lowercase, digits, "-_+/"]
_FIRST_CODE = 48


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all the token's characters, or null.

    Tokens with only letters or only digits are treated as base62: words and numbers can match a
    smaller alphabet by coincidence, and are then clearly not uniform.
    """
    patterns = {name: f"^[{re.escape(chars)}]++$" for name, chars in ALPHABETS.items()}
    matches = (when(token.rlike(pattern), name) for name, pattern in patterns.items())
    return coalesce(when(token.rlike("^([A-Za-z]++|[0-9]++)$"), "base62"), *matches)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the uniformity, runs and serial correlation p-values using Fisher's method.

    No test materializes an array of the token's characters, so tokens can be megabytes long.
    """

    def run_tests(alphabet: Column) -> Column:
        p_chars = _uniformity_test(
            token, alphabet, split(alphabet, ""), _count_occurrences
        )
        p_classes = _uniformity_test(
            token, alphabet, lit(_CHAR_CLASSES), _count_chars_in
        )
        p_serial = _serial_correlation_test(token, alphabet)
        return _fisher_combine(
            [p_chars, p_classes, _runs_test(token, alphabet), p_serial]
        )

    alphabet_cases = (
        when(encoding == name, chars) for name, chars in ALPHABETS.items()
    )
    return let(coalesce(*alphabet_cases), run_tests)


def _uniformity_test(
    token: Column, alphabet: Column, categories: Column, count_fn: Callable
) -> Column:
    """Return Pearson's chi-squared p-value, counting characters with ``count_fn(text, category)``.

    Single-character categories have statistical power on long tokens; character classes have it on
    short ones.
    """

    def chi_squared_term(category: Column) -> Column:
        expected = count_fn(alphabet, category) / length(alphabet) * length(token)
        return let(
            expected,
            lambda mean: try_divide(F.pow(count_fn(token, category) - mean, 2), mean),
        )

    terms = array_compact(transform(categories, chi_squared_term))
    return let(terms, lambda x: _chi_squared_tail(array_sum(x), size(x) - 1))


def _runs_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a runs test that character values switch parity with probability 0.5.

    Runs of high and low values would largely duplicate the serial correlation test, and Fisher's
    method requires independent tests.
    """
    parity_bits = _translate(token, alphabet, "01" * 32)
    num_pairs = length(token) - 1
    transitions = let(
        parity_bits,
        lambda x: _count_occurrences(x, lit("01")) + _count_occurrences(x, lit("10")),
    )
    return 2 * _normal_tail(F.abs(2 * transitions - num_pairs) / sqrt(num_pairs))


def _serial_correlation_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a lag-1 autocorrelation test on the character values."""
    alphabet_size = length(alphabet)
    num_pairs = length(token) - 1
    mean = _FIRST_CODE + (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12

    def sum_lagged_products(codes: Column) -> Column:
        def deviation(pos: Column) -> Column:
            return F.ascii(substring(codes, pos, 1).cast("string")) - mean

        def add_product(acc: Column, pos: Column) -> Column:
            return acc + deviation(pos) * deviation(pos + 1)

        return aggregate(sequence(lit(1), num_pairs), lit(0.0), add_product)

    # Cast to binary for constant-time indexing; Spark scans strings from the start.
    ordinal_chars = bytes(range(_FIRST_CODE, _FIRST_CODE + 64)).decode()
    product_sum = let(
        _translate(token, alphabet, ordinal_chars).cast("binary"), sum_lagged_products
    )
    return 2 * _normal_tail(F.abs(product_sum) / variance / sqrt(num_pairs))


def _count_occurrences(text: Column, part: Column) -> Column:
    return (length(text) - length(replace(text, part))) / length(part)


def _count_chars_in(text: Column, characters: Column) -> Column:
    return length(text) - length(_translate(text, characters, ""))


def _translate(text: Column, characters: Column, replacements: str) -> Column:
    return call_function("translate", text, characters, lit(replacements))


def _fisher_combine(p_values: list[Column]) -> Column:
    def tail_probability(neg_log_sum: Column) -> Column:
        terms = (
            F.pow(neg_log_sum, k) / math.factorial(k) for k in range(len(p_values))
        )
        return exp(-neg_log_sum) * sum(terms)

    return let(-sum(log(greatest(p, lit(1e-300))) for p in p_values), tail_probability)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail by the Wilson-Hilferty (1931) cube root transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate the normal upper tail within 0.00015 (logistic fit of Bowling et al., 2009)."""
    return let(z, lambda x: 1 / (1 + exp(1.5976 * x + 0.07056 * F.pow(x, 3))))
