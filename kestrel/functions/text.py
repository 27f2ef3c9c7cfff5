"""Column expressions for text: e-mail normalisation, HTML to text, name casing.

All are built-in Spark expressions (JVM regexes), so they run inside whole-stage code
generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def normalize_email(col) -> Column:
    """E-mail with surrounding white space removed and lower-cased; null stays null."""
    return F.lower(strip(col))


def email_domain(col) -> Column:
    """Text after the last '@' of the normalised e-mail; null without an '@'."""
    e = normalize_email(col)
    return F.when(e.contains("@"), F.substring_index(e, "@", -1))


# Named character references decoded by html_to_text, besides numeric ones; '&amp;' is
# decoded last so that '&amp;lt;' becomes '&lt;'.
HTML_NAMED_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                       ("&apos;", "'"), ("&nbsp;", " ")]


def html_to_text(col) -> Column:
    """Plain text of an HTML fragment; null stays null.

    Steps, in order: drop script and style elements with their content and ``<!-- -->``
    comments; drop every tag ('<' then a letter, '/' or '!', through the next '>');
    decode numeric character references, the named ones above and ``&amp;``, each once; drop characters
    that are not Unicode scalar values. Other text and white space are kept.
    """
    t = _c(col)
    t = F.regexp_replace(t, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    t = F.regexp_replace(t, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"<[A-Za-z/!][^>]*>", "")
    t = decode_entities(t)
    return drop_invalid_chars(t)


def decode_entities(t: Column) -> Column:
    """Replace every character reference by the character it names, in one pass.

    The text between references and the references themselves are taken apart, decoded and
    joined again. Numbers that are no Unicode scalar value (surrogates, above U+10FFFF)
    decode to nothing.
    """
    named = dict([*HTML_NAMED_ENTITIES, ("&amp;", "&")])
    pattern = r"&#[xX][0-9A-Fa-f]{1,8};|&#[0-9]{1,10};|" + "|".join(named)
    names = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])

    def decode(between: Column, reference: Column) -> Column:
        number = F.regexp_extract(reference, "[0-9A-Fa-f]+", 0)
        code = F.when(F.lower(F.substring(reference, 3, 1)) == "x", F.conv(number, 16, 10)).otherwise(number).try_cast("bigint")
        valid = (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        char = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(F.lit(""))
        char = F.when(reference.startswith("&#"), char).otherwise(names[reference])
        return F.concat(between, F.coalesce(char, F.lit("")))

    references = F.regexp_extract_all(t, F.lit(pattern), F.lit(0))
    return F.array_join(F.zip_with(F.split(t, pattern), references, decode), "")


def drop_invalid_chars(t: Column) -> Column:
    """Remove lone surrogates, the only characters of a string that are not scalar values."""
    return F.regexp_replace(t, r"[\x{D800}-\x{DFFF}]", "")


def camel_to_snake(name: str) -> str:
    """``jobId`` to ``job_id``: '_' at each lower-case letter or digit to upper-case boundary."""
    import re

    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def title_case(col) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest
    (``o'neil a-b`` gives ``O'Neil A-B``, unlike ``initcap``, which only looks at spaces)."""
    chars = F.split(_c(col), "")

    def is_letter(ch: Column) -> Column:
        return ch.rlike(r"^\p{L}$")

    cased = F.transform(chars, lambda ch, i: F.when((i == 0) | ~is_letter(chars[i - 1]), F.upper(ch))
                        .otherwise(F.lower(ch)))
    return F.when(_c(col).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def split_part(col, sep: str, index: int) -> Column:
    """Element ``index`` (0-based, negatives from the end) of the text split on a literal
    separator; null when out of range."""
    import re

    parts = F.split(_c(col), re.escape(sep), -1)
    return F.get(parts, index) if index >= 0 else F.get(parts, F.size(parts) + index)


def split_expand(col, sep: str, n: int) -> list[Column]:
    """The text split at most ``n`` times on a literal separator, as ``n + 1`` columns."""
    import re

    parts = F.split(_c(col), re.escape(sep), n + 1)
    return [F.get(parts, i) for i in range(n + 1)]


def word_count(col, word: str) -> Column:
    """Occurrences of a whole word (case ignored) among the white-space separated words."""
    words = F.split(F.lower(_c(col)), r"(?U)\s+")
    return F.size(F.filter(words, lambda w: w == F.lit(word.lower())))


def substring_count(col, needle: str) -> Column:
    """Non-overlapping occurrences of a literal substring."""
    import re

    return F.regexp_count(_c(col), F.lit(re.escape(needle)))


def sanitize_utf8(col) -> Column:
    """Text with invalid UTF-8 byte sequences dropped (replacement characters removed too)."""
    return F.regexp_replace(F.make_valid_utf8(_c(col)), "�", "")


def pay_range(col) -> Column:
    """``min_pay``, ``max_pay`` and ``pay_period`` of a text like '£20,000 - £25,000.50 per annum'.

    Null unless the whole text is of that form: two amounts, with or without commas between
    thousands, and per annum, per day or per hour.
    """
    amount = r"£([0-9]+(?:\.[0-9]+)?|[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?)"
    pattern = rf"\A{amount} - {amount} (per annum|per day|per hour)\z"

    def number(group: int) -> Column:
        return F.translate(F.regexp_extract(_c(col), pattern, group), ",", "").cast("double")

    return F.when(_c(col).rlike(pattern), F.struct(
        number(1).alias("min_pay"), number(2).alias("max_pay"),
        F.regexp_extract(_c(col), pattern, 3).alias("pay_period")))
