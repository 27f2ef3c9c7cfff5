import pytest

from kestrel.functions.text import pay_range


def test_pay_is_read_only_from_whole_texts_of_the_form(spark):
    # Made-up pay texts.
    texts = {"£20,000 - £25,000.50 per annum": (20000.0, 25000.5, "per annum"), "£9 - £10.25 per hour": (9.0, 10.25, "per hour"),
             "£1234 - £1,234,567 per day": (1234.0, 1234567.0, "per day"), "Competitive": None, "£1,00 - £200 per day": None,
             "£9 - £10 per hour\n": None, "from £9 - £10 per hour": None, "£9  - £10 per hour": None, "£9. - £10 per hour": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pay_range("t").alias("pay")).collect()
    assert {r.t: r.pay and tuple(r.pay) for r in rows} == texts
