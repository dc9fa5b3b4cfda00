import pytest

from tablelens.functions import text
from tablelens.operators import quality

# made-up strings covering letter case, padding and non-ASCII letters
SAMPLES = ["ABC", "abc", "Abc Def", "aBc", "ÉCOLE", "école", "Ñandú Ärger", "  padded", "tab\t", "123", "", "A1", "Ǆemal", "x-Y"]


def test_case_checks_match_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    from pyspark.sql import functions as F

    rows = df.select("s", text.is_upper(F.col("s")).alias("u"), text.is_lower(F.col("s")).alias("l"),
                     text.is_title(F.col("s")).alias("t"), text.is_padded(F.col("s")).alias("p")).collect()
    for r in rows:
        s = r["s"]
        assert (r["u"], r["l"], r["t"], r["p"]) == (s.isupper(), s.islower(), s.istitle(), s != s.strip()), s


def test_patterns(spark):
    from pyspark.sql import functions as F

    # made-up addresses and phone numbers
    emails = {"a.b@example.com": True, " a@b.co": False, "ñ@example.com": False, "a@b": False, "x+y@d.org": True}
    phones = {"+14155550100": True, "0123": False, "(415) 555": False, "9": True}
    df = spark.createDataFrame([(k,) for k in emails], "v string")
    got = dict(df.select("v", text.full_match(F.col("v"), text.EMAIL_PATTERN)).collect())
    assert got == emails
    df = spark.createDataFrame([(k,) for k in phones], "v string")
    assert dict(df.select("v", text.full_match(F.col("v"), text.PHONE_PATTERN)).collect()) == phones


def test_quality_scores_on_small_table(spark):
    # made-up customer rows with a repeated row, a bad email, an out-of-range age and padding
    rows = [
        (1, "Ann", "ann@example.com", 30, 10.0),
        (1, "Ann", "ann@example.com", 30, 10.0),
        (2, " bob", "bob-at-example", 200, -5.0),
        (3, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, email string, age bigint, discount_rate double")
    facts = quality.quality_facts(df)
    scores = quality.dimension_scores(facts)
    assert scores["completeness"] == pytest.approx(1 - 4 / 20)
    assert scores["uniqueness"] == pytest.approx(1 - 1 / 4)
    by = {c.name: c for c in facts.columns}
    assert quality.detected_type(by["email"]) == "email"
    assert quality.validity_score(by["email"]) == pytest.approx(2 / 3)
    assert quality.accuracy_score(by["age"]) == pytest.approx(1 - 1 / 3)
    assert quality.accuracy_score(by["discount_rate"]) == pytest.approx(1 - 1 / 3)
    # " bob" is lower case (no mixed-case value) but padded
    assert quality.consistency_score(by["name"]) == pytest.approx(1 - 1 / 3)
