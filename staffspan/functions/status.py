"""Null-safe transaction predicates. A null code evaluates to false, never to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffspan import codes


def has_code(column: str, *values: str) -> Column:
    """Check whether ``column`` is in ``values``. Never null, so it is safe to negate."""
    in_list = ", ".join(map(repr, values))
    return F.expr(f"{column} IS NOT NULL AND {column} IN ({in_list})")


def is_in_program() -> Column:
    return has_code("in_program", codes.IN_PROGRAM)


def is_active() -> Column:
    return has_code("pay_status", codes.ACTIVE)


def is_on_strength() -> Column:
    """Check whether the person still holds the job, either active or on leave."""
    return has_code("pay_status", *codes.ON_STRENGTH)


def is_on_leave() -> Column:
    return has_code("pay_status", codes.UNPAID_LEAVE, codes.PAID_LEAVE)


def is_serving() -> Column:
    """Check whether the row counts toward headcount: on strength in a program position."""
    return is_in_program() & is_on_strength()


def is_term() -> Column:
    return has_code("empl_class", *codes.TERM_CLASSES)


def is_indeterminate() -> Column:
    return has_code("empl_class", codes.INDETERMINATE)


def is_substantive() -> Column:
    return has_code("appt_type", codes.SUBSTANTIVE)


def is_secondment() -> Column:
    return has_code("appt_type", codes.SECONDMENT_IN)


def is_sunset_notice() -> Column:
    return has_code("reason_descr", codes.SUNSET_NOTICE)


def is_end_of_term() -> Column:
    return has_code("reason_descr", codes.END_OF_TERM)


def to_tf_flag(condition: Column) -> Column:
    """Convert a boolean to the 'T'/'F' flag used in reporting tables. Null maps to 'F'."""
    return F.when(condition, "T").otherwise("F")


def appointment_codes() -> dict[str, Column]:
    """Return integer appointment codes; ``substantive`` is 2 inside the program and 1 outside."""
    substantive = is_substantive()
    return {
        "substantive_old": substantive.cast("int"),
        "substantive": substantive.cast("int")
        + (substantive & is_in_program()).cast("int"),
        "secondment": is_secondment().cast("int"),
    }
