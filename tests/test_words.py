from datetime import datetime

from adpulse.functions.text import space_tokens

# (line, expected tokens) for single-space splitting.
LINES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("hi, , hi !", ["hi,", ",", "hi", "!"]),
    ("Spark spark café café", ["Spark", "spark", "café", "café"]),
]
BLOCK = [",", ".", "?", "!", "#", "@", "$", "_"]


def _lines(spark):
    return spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINES)], "line_id long, value string")


def test_a_final_carriage_return_is_a_token(spark):
    assert spark.createDataFrame([("a  \r",)], "value string").select(space_tokens("value")).first()[0] == ["a", "", "\r"]
