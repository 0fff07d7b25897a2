"""Column expressions shared by the jobs; all run inside the JVM."""
from schoolstats.functions.parsing import (digits_id, gender_label, is_blank, is_digits,
                                           is_email, is_photo_name, parse_point,
                                           parse_visit_date, strip_controls, utc_date)
from schoolstats.functions.text import display_text, title_case

__all__ = [
    "digits_id", "display_text", "gender_label", "is_blank",
    "is_digits", "is_email", "is_photo_name", "parse_point",
    "parse_visit_date", "strip_controls", "title_case",
    "utc_date",
]
