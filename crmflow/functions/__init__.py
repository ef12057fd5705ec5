"""Column expressions used by the operators. All stay inside the JVM."""

from crmflow.functions.expressions import (
    email_norm,
    epoch_micros,
    from_epoch_micros,
    full_name,
    id_present,
    is_from_guest,
    json_key_truthy,
    json_kind,
    ntz,
    parse_json,
    phone_from_mobile,
    phone_norm,
    prefixed_key,
    profile_key,
    render_tags,
    seconds_between,
    sorted_set_with_null,
    to_json_keep_nulls,
    truncate_amount,
)

__all__ = [
    "email_norm",
    "epoch_micros",
    "from_epoch_micros",
    "full_name",
    "id_present",
    "is_from_guest",
    "json_key_truthy",
    "json_kind",
    "ntz",
    "parse_json",
    "phone_from_mobile",
    "phone_norm",
    "prefixed_key",
    "profile_key",
    "render_tags",
    "seconds_between",
    "sorted_set_with_null",
    "to_json_keep_nulls",
    "truncate_amount",
]
