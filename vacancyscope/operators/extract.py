"""From saved advert files to one listings row per file.

``scan_advert_files`` decodes bytes to page text; ``flag_advert_files`` gates
files by name; the ``extract_*`` operators read one field each; and
``parse_adverts`` assembles the full listings row. All of it is a single
narrow pass over the file table without a shuffle. Only the walk through a page's tags
runs in Python, on 100 pages at a time; everything before and after it is Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyscope.functions import html as H
from vacancyscope.functions.dates import year_from_date_text
from vacancyscope.functions.salary import with_salary
from vacancyscope.functions.text import delete_lf, non_empty, strip_ws
from vacancyscope.operators.staging import fence
from vacancyscope.sources.tables import Marker

# A file is an advert when its name starts with three word characters (Unicode
# letters, decimal digits, underscore) and three decimal digits.
ADVERT_NAME_RE = r"^[\p{L}\p{Nd}_]{3}\p{Nd}{3}"

# Detail-table labels, in the order they are tried: (label cell tag, label text).
LABELS = {"date_text": (("td", "Placed on:"), ("th", "Placed On:")),
          "location": (("td", "Location:"), ("th", "Location:")),
          "salary_text": (("th", "Salary:"),)}
FIELDS = ("job_title", "date_text", "salary_text", "role", "organisation", "location")


def decode_page(content: Column) -> Column:
    """UTF-8 text of file bytes: bad sequences become U+FFFD, one leading BOM
    is dropped, and CRLF then CR become LF."""
    text = F.make_valid_utf8(content.cast("string"))
    text = F.regexp_replace(text, "^\ufeff", "")
    return F.regexp_replace(text, "\r\n?", "\n")


def is_advert(file_name: Column) -> Column:
    return F.coalesce(file_name.rlike(ADVERT_NAME_RE), F.lit(False))


def scan_advert_files(files: DataFrame) -> DataFrame:
    """One row per file: path, base name and decoded page text."""
    return files.select("file_path", F.col("file_name").alias("filename"),
                        decode_page(F.col("content")).alias("html"))


def flag_advert_files(files: DataFrame) -> DataFrame:
    return files.select("file_path", F.col("file_name").alias("filename"),
                        is_advert(F.col("file_name")).alias("is_advert"))


def tidy_date(text: Column) -> Column:
    """A date's text without ordinal endings, as ``parse_placed_on`` reads it."""
    text = F.replace(text, F.lit("th"), F.lit(""))
    for long, short in (("1st", "1"), ("2nd", "2"), ("3rd", "3")):
        text = F.replace(text, F.lit(long), F.lit(short))
    return non_empty(text)


def tidy_label_text(text: Column) -> Column:
    """A detail's text on one line, in lower case, trimmed."""
    return non_empty(strip_ws(F.lower(delete_lf(text))))


def extract_fields(df: DataFrame, page: str = "page", fields: Sequence[str] = FIELDS,
                   details: Mapping[str, str] | None = None) -> DataFrame:
    """Add the advert fields read from the decoded page text in column ``page``.

    Each page is read once for all fields. ``details`` names further columns and the label
    (as in 'Hours:') whose text each gets, not tidied.
    """
    details = details or {}
    labels = {name: own for name, own in LABELS.items() if name in fields}
    labels |= {name: (("td", label), ("th", label)) for name, label in details.items()}
    read = df.withColumn("_read", H.page_fields(F.col(page), labels, "role" in fields))
    value = lambda name: F.col("_read")[name]
    tidied = {"job_title": lambda: non_empty(F.lower(delete_lf(value("title")))),
              "organisation": lambda: non_empty(F.lower(delete_lf(F.substring_index(value("organisation"), "-", 1)))),
              "date_text": lambda: tidy_date(value("date_text")),
              "location": lambda: tidy_label_text(value("location")),
              "salary_text": lambda: non_empty(value("salary_text")),
              "role": lambda: non_empty(F.lower(delete_lf(value("role"))))}
    return fence(read.withColumns({name: tidied[name]() for name in fields} | {name: value(name) for name in details})
                 .drop("_read"))


def adverts_with_page(files: DataFrame) -> DataFrame:
    """Advert files with their decoded page text in column ``page``."""
    return (files.where(is_advert(F.col("file_name")))
            .select("file_path", F.col("file_name").alias("filename"), "crawl", "modified_at",
                    decode_page(F.col("content")).alias("page")))


def extract_field(files: DataFrame, name: str) -> DataFrame:
    return extract_fields(adverts_with_page(files), fields=[name]).select("file_path", name)


def extract_title(files: DataFrame) -> DataFrame:
    return extract_field(files, "job_title")


def extract_date(files: DataFrame) -> DataFrame:
    return extract_field(files, "date_text")


def extract_organisation(files: DataFrame) -> DataFrame:
    return extract_field(files, "organisation")


def extract_location(files: DataFrame) -> DataFrame:
    return extract_field(files, "location")


def extract_salary_text(files: DataFrame) -> DataFrame:
    return extract_field(files, "salary_text")


def extract_role(files: DataFrame) -> DataFrame:
    return extract_field(files, "role")


def dated_adverts(files: DataFrame) -> DataFrame:
    """Advert files with ``crawl``, ``modified_at`` and extracted ``date_text``."""
    return extract_fields(adverts_with_page(files), fields=["date_text"]).select(
        "file_path", "filename", "crawl", "modified_at", "date_text")


def derive_year(files: DataFrame) -> DataFrame:
    return (extract_date(files)
            .select("file_path", "date_text", year_from_date_text(F.col("date_text")).alias("year")))


def titles_and_dates(files: DataFrame) -> DataFrame:
    """Per saved file: file_path, crawl, is_advert, and an advert's job_title and date_text."""
    flag = is_advert(F.col("file_name"))
    pages = files.select("file_path", "crawl", flag.alias("is_advert"),
                         F.when(flag, decode_page(F.col("content"))).alias("page"))
    return extract_fields(pages, fields=["job_title", "date_text"]).drop("page")


PARSED_COLUMNS = ["file_path", "filename", "is_advert", "job_title", "date_text", "year", "salary",
                  "role", "organisation", "location"]


def parse_adverts(files: DataFrame, markers: Sequence[Marker], keep: Sequence[str] = (),
                  with_currency: bool = False) -> DataFrame:
    """One listings row per saved file; non-advert files keep only their name.

    ``keep`` names extra input columns to carry along (e.g. ``crawl``,
    ``modified_at``) for jobs that need them; ``with_currency`` also keeps the
    salary marker and currency that decided each salary.
    """
    flag = is_advert(F.col("file_name"))
    staged = files.select(
        "file_path", F.col("file_name").alias("filename"), flag.alias("is_advert"), *keep,
        F.when(flag, decode_page(F.col("content"))).alias("page"))
    fields = extract_fields(staged).drop("page")
    with_year = fields.withColumn("year", year_from_date_text(F.col("date_text")))
    priced = with_salary(with_year, "salary_text", markers)
    extra = ["marker", "currency"] if with_currency else []
    return priced.select(*PARSED_COLUMNS, *extra, *keep)
