import datetime as dt
import re

import pytest

from kestrel.functions.skills import extract_skills
from kestrel.functions.text import html_to_text


def _python_html_to_text(s):
    # A direct Python statement of the conversion rules, used as the brute-force answer.
    if s is None:
        return None
    s = re.sub(r"(?is)<script\b[^>]*>.*?</script\s*>", "", s)
    s = re.sub(r"(?is)<style\b[^>]*>.*?</style\s*>", "", s)
    s = re.sub(r"(?s)<!--.*?-->", "", s)
    s = re.sub(r"<[A-Za-z/!][^>]*>", "", s)

    def num(m):
        r = m.group(1)
        code = int(r[1:], 16) if r[0] in "xX" else int(r)
        return "" if code > 0x10FFFF or 0xD800 <= code <= 0xDFFF else chr(code)

    s = re.sub(r"&#([xX][0-9A-Fa-f]{1,8}|[0-9]{1,10});", num, s)
    for a, b in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
                 ("&nbsp;", "\u00a0")]:
        s = s.replace(a, b)
    return s.replace("&amp;", "&")


# Made-up HTML fragments for the test, with odd markup and references.
ODD_HTML = [
    None, "", "plain text & more", "<p>Caf&eacute; &amp;lt;b&amp;gt;</p>",
    "<SCRIPT type='x'>alert(1)</SCRIPT>keep<style>p{}</style> me", "a <!-- gone --> b",
    "x &#64; y &#x1F642; z &#xD800; w", "1 < 2 and 3 > 2", "&#x0001F642; &#9999999999; &#65", "<br/>line<br>break\n\ttabs",
    "&nbsp;&quot;q&quot; &apos;a&#39;", "<a href='x'>link</a> <3 <!doctype html>",
]


def test_html_to_text_matches_python_rules(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ODD_HTML)], "id int, s string")
    got = {r.id: r.t for r in df.select("id", html_to_text("s").alias("t")).collect()}
    assert got == {i: _python_html_to_text(s) for i, s in enumerate(ODD_HTML)}


def test_skills_example(spark):
    df = spark.createDataFrame([("<b>MSSQL</b> and Power  BI",), (None,), ("R and rust; py",)], "t string")
    got = [r.s for r in df.select(extract_skills("t").alias("s")).collect()]
    assert got == [["Power BI", "SQL", "SQL Server"], [], ["Python", "R"]]
