"""Personnel system codes and the labels used in published reports.

Codes are matched exactly: comparisons are case- and whitespace-sensitive.
"""

# in_program
IN_PROGRAM = "Y"
OUT_OF_PROGRAM = "N"

# empl_class
TERM_CLASSES = (
    "Greater than 6 months",
    "=or> 3 months =or< 6 months",
    "Less than 3 months",
)
INDETERMINATE = "Indeterminate"

# appt_type
SUBSTANTIVE = "Substantive"
SECONDMENT_IN = "Secondment In"
ACTING = "Acting"
ASSIGNMENT = "Assignment"

# pay_status
ACTIVE = "Active"
UNPAID_LEAVE = "Leave of Absence"
PAID_LEAVE = "Leave With Pay"
ON_STRENGTH = (ACTIVE, UNPAID_LEAVE, PAID_LEAVE)

# reason_descr
SUNSET_NOTICE = "Sunset Program"
END_OF_TERM = "End of Specified Term"
EXTENSION = "Extension"

# Codes referenced by business rules, keyed by column.
RULE_CODES = {
    "in_program": (IN_PROGRAM, OUT_OF_PROGRAM),
    "reason_descr": (SUNSET_NOTICE, END_OF_TERM, EXTENSION),
    "appt_type": (SUBSTANTIVE, SECONDMENT_IN, ACTING, ASSIGNMENT),
    "empl_class": (*TERM_CLASSES, INDETERMINATE),
    "pay_status": ON_STRENGTH,
}

# change_kind
INSERT = "insert"
DELETE = "delete"

# file_kind
TRACKER_FILE = "tracker"
POSITIONS_FILE = "positions"

# Published employment categories; permanent staff are labelled with INDETERMINATE.
TERM = "Term"
SUNSET_TERM = "Sunset Term"
ACTING_OR_ASSIGNED = "Acting/Assignment"
TEMPORARILY_PLACED = "Acting/Assignment/Secondment"
NOT_PROGRAM_SUBSTANTIVE = "Acting/assignment in program, not program Substantive"
OTHER = "Other"
