"""Column expressions shared by the operators."""

from stocksmith.functions.dates import months_before, parse_date
from stocksmith.functions.money import money, money_term, round_money
from stocksmith.functions.text import CI_AI, ci, ci_eq, ci_in, first_spelling

__all__ = [
    "CI_AI",
    "ci",
    "ci_eq",
    "ci_in",
    "first_spelling",
    "months_before",
    "parse_date",
    "money",
    "money_term",
    "round_money",
]
