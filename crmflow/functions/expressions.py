"""``Column -> Column`` building blocks.

Every function returns a built-in Spark expression, so whole-stage code
generation covers them and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Timestamps in JSON documents: ISO-8601 without zone, microseconds kept.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": JSON_TIMESTAMP_FORMAT,
    "timestampFormat": JSON_TIMESTAMP_FORMAT,
}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A ``datetime`` as a TIMESTAMP_NTZ literal, read as wall-clock time, so
    comparisons with the tables' timestamps do not depend on the session
    time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


_DAY_MICROS = 86_400_000_000


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ read as UTC wall-clock
    time. Built from the value's fields, so no daylight-saving gap or overlap
    of the session time zone enters the arithmetic."""
    t = _col(c)
    return F.unix_micros(
        F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                         F.extract(F.lit("SECOND"), t), F.lit("UTC"))
    )


def from_epoch_micros(m: ColumnOrName) -> Column:
    """The TIMESTAMP_NTZ whose ``epoch_micros`` is ``m``."""
    m = _col(m)
    day = F.floor(m / F.lit(_DAY_MICROS))
    rest = m - day * F.lit(_DAY_MICROS)
    d = F.date_from_unix_date(day.cast("int"))
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.floor(rest / F.lit(3_600_000_000)).cast("int"),
        F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in seconds (fractional) between two TIMESTAMP_NTZ values."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def _is_text(c: ColumnOrName) -> Column:
    """Whether a column holds text, known when the query is planned."""
    return F.typeof(_col(c)) == F.lit("string")


def id_present(c: ColumnOrName) -> Column:
    """True when a numeric id is neither NULL nor 0, or a text id neither NULL nor '';
    never NULL itself."""
    text = _col(c).cast("string")
    return F.coalesce(F.when(_is_text(c), text != "").otherwise(text.try_cast("double") != 0), F.lit(False))


def prefixed_key(prefix: str, c: ColumnOrName) -> Column:
    """``prefix`` followed by the value as text, e.g. ``uid42``."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def profile_key(id_col: ColumnOrName = "id", guest_col: ColumnOrName = "guest_id") -> Column:
    """``uid<id>`` when id is present, else ``gid<guest_id>`` when present, else NULL."""
    return F.when(id_present(id_col), prefixed_key("uid", id_col)).when(
        id_present(guest_col), prefixed_key("gid", guest_col)
    )


def is_from_guest(guest_col: ColumnOrName = "guest_id") -> Column:
    """True when the guest id is a positive number, also as text; anything else gives false."""
    text = _col(guest_col).cast("string")
    number = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.coalesce(number & (text.try_cast("double") > 0), F.lit(False))


def full_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name") -> Column:
    """Both parts joined by one space, else the non-empty one, else ''; no trimming."""
    return F.concat_ws(" ", F.nullif(_col(first), F.lit("")), F.nullif(_col(last), F.lit("")))


def phone_from_mobile(mobile: ColumnOrName = "mobile") -> Column:
    """The mobile number, or NULL when it is NULL or ''."""
    return F.nullif(_col(mobile), F.lit(""))


def truncate_amount(c: ColumnOrName) -> Column:
    """Whole part of an amount, toward zero: 12.90 -> 12, -3.70 -> -3. Of text, the
    integer it starts with: ' 12.5 CNY' -> 12; NULL without one."""
    digits = F.regexp_extract(_col(c).cast("string"), r"^\s*([+-]?\d+)", 1)
    return F.when(_is_text(c), F.nullif(digits, F.lit("")).try_cast("bigint")).otherwise(_col(c).try_cast("bigint"))


def _json_value_falsy(value_json: Column) -> Column:
    """For the JSON text of one value: null, false, "" or a numeric zero."""
    numeric_zero = F.coalesce(value_json.try_cast("double") == F.lit(0.0), F.lit(False))
    return value_json.isin("null", "false", '""') | numeric_zero


def parse_json(json_text: ColumnOrName) -> Column:
    """The text as a variant, or NULL unless the whole text is one JSON value.

    The parser stops after the first value. Inside an array and as the last value
    of an object, whatever follows it makes one of the two fail.
    """
    text = _col(json_text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    held = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(listed & held, F.try_parse_json(text))


def json_key_truthy(json_text: ColumnOrName, key: str) -> Column:
    """Whether a JSON object holds ``key`` with a truthy value.

    Missing keys and the values null, false, 0 and "" are false; anything else,
    including {}, [], "0" and "false", is true. NULL, unparsable and non-object
    text gives false. Keys match exactly; with repeated keys the last one wins
    (the session must allow repeated keys, see ``crmflow.session.JOB_CONF``).
    """
    value = F.try_variant_get(parse_json(json_text), f"$.{key}", "variant")
    value_json = F.to_json(value)
    return F.coalesce(~_json_value_falsy(value_json), F.lit(False))


def json_kind(json_text: ColumnOrName) -> Column:
    """Kind of a JSON text: NULL for NULL input, else 'unparsable', 'null',
    'object', 'array', 'string', 'number' or 'boolean'."""
    text = _col(json_text)
    parsed = parse_json(text)
    schema = F.schema_of_variant(parsed)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(parsed.isNull(), F.lit("unparsable"))
        .when(F.is_variant_null(parsed), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == F.lit("STRING"), F.lit("string"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def sorted_set_with_null(values: Column, has_null: Column) -> Column:
    """Distinct non-NULL values sorted ascending, with one NULL appended when
    ``has_null`` is true. ``values`` is the array from ``collect_set``."""
    base = F.array_sort(F.coalesce(values, F.array().cast("array<string>")))
    return F.when(
        F.coalesce(has_null, F.lit(False)),
        F.concat(base, F.array(F.lit(None).cast("string"))),
    ).otherwise(base)


def render_tags(tags: ColumnOrName) -> Column:
    """Render a tag list as the CRM stores it.

    Elements are joined by ',' with NULL as an empty token, commas inside values
    are not escaped, and a non-empty result is wrapped in ',' on both sides:
    [a, NULL] -> ',a,,', [NULL] -> '' and [] -> ''.
    """
    joined = F.coalesce(F.array_join(_col(tags), ",", ""), F.lit(""))
    return F.when(joined != F.lit(""), F.concat(F.lit(","), joined, F.lit(","))).otherwise(F.lit(""))


def to_json_keep_nulls(c: Column) -> Column:
    """JSON text of a struct with NULL fields written as null, timestamps as ISO-8601."""
    return F.to_json(c, JSON_OPTIONS)


_UNICODE_SPACE = r"(?U)\s"


def email_norm(email: ColumnOrName) -> Column:
    """Trimmed (Unicode white space) and lower-cased email, or NULL unless it
    then has exactly one '@', no white space and a '.' after the '@'."""
    trimmed = F.lower(F.regexp_replace(_col(email), r"(?U)^\s+|\s+$", ""))
    valid = trimmed.rlike(r"^[^@]*@[^@]*\.[^@]*$") & ~trimmed.rlike(_UNICODE_SPACE)
    return F.when(valid, trimmed)


def phone_norm(phone: ColumnOrName) -> Column:
    """ASCII digits of a phone number without the +86/0086 country code and one
    leading trunk '0'; NULL when no digit remains."""
    digits = F.regexp_replace(_col(phone), r"[^0-9]", "")
    no_country = (
        F.when(digits.startswith("0086"), F.substring(digits, 5, 1 << 20))
        .when(digits.startswith("86") & (F.length(digits) == 13), F.substring(digits, 3, 1 << 20))
        .otherwise(digits)
    )
    no_trunk = F.when(no_country.startswith("0"), F.substring(no_country, 2, 1 << 20)).otherwise(no_country)
    return F.nullif(no_trunk, F.lit(""))
