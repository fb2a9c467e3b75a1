"""Reading the forum tables and writing stored tables and reports."""

from forumlens.sources.tables import (
    load_answers,
    load_question_updates,
    load_questions,
    load_tag_catalog,
    load_users,
    read_table,
    table_path,
)
from forumlens.sources.reports import read_report_csv, write_report_csv

__all__ = [
    "load_answers",
    "load_question_updates",
    "load_questions",
    "load_tag_catalog",
    "load_users",
    "read_report_csv",
    "read_table",
    "table_path",
    "write_report_csv",
]
