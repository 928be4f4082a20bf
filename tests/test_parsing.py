"""The text parsers against plain Python statements of the same rules, on many generated strings."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from shopframe.functions.parsing import number_from_text, us_date

NUMBER = re.compile(r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *")
DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def python_number(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    if not m:
        return None
    value = float(m.group(1))
    return None if math.isinf(value) else value


def python_date(text):
    if text is None:
        return None
    m = DATE.fullmatch(text)
    if not m:
        return None
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def test_number_rule_on_generated_text(spark):
    rnd = random.Random(7)
    alphabet = "0123456789" * 3 + ".eE+- $,dNa\t\n\r\u2028"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(3000)]
    texts += ["12.5\n", "12.5\r\n", "12.5\u2028", "1e400", "-1e400", " 12 ", "٣", "1_000", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(number_from_text("t")).collect()]
    assert got == [python_number(t) for t in texts]


def test_date_rule_on_generated_text(spark):
    rnd = random.Random(11)
    texts = []
    for _ in range(3000):
        m = str(rnd.randint(0, 14)).zfill(rnd.choice([1, 2]))
        d = str(rnd.randint(0, 32)).zfill(rnd.choice([1, 2]))
        y = str(rnd.choice([1999, 2000, 2023, 2024, 2100, 999]))
        sep = rnd.choice(["/", "/", "/", "-"])
        texts.append(f"{m}{sep}{d}/{y}")
    texts += ["2/29/2024", "2/29/2023", "02/29/2000", "2/29/1900", None, "", "1/1/20240", "1/1/2024\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(us_date("t")).collect()]
    assert got == [python_date(t) for t in texts]
