"""Text clean-up: phone numbers, e-mail domains, addresses and job titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_phone(phone) -> Column:
    """Drop brackets, plus and hyphen signs, trim the ends, keep inner spaces."""
    return F.trim(F.regexp_replace(_col(phone), r"[()+\-]", ""))


def phone_digits(phone) -> Column:
    return F.regexp_replace(_col(phone), r"[^0-9]", "")


def email_domain(email) -> Column:
    """Lower-cased, trimmed text after the last '@'; null without an '@'."""
    e = _col(email)
    return F.when(e.contains("@"), F.lower(F.trim(F.substring_index(e, "@", -1))))


def address_part(address, index: int) -> Column:
    """Line ``index`` (0-based) of a newline-separated address, trimmed; null if missing."""
    return F.trim(F.get(F.split(_col(address), "\n"), index))


# Job-title keywords per category (Portuguese titles, matched case-sensitively, first match wins).
JOB_CATEGORIES = [
    ("Leadership", ["Executivo", "Diretor", "Gerente"]),
    ("Management", ["Coordenador", "Supervisor", "Especialista"]),
    ("Professional", ["Analista", "Consultor", "Desenvolvedor"]),
    ("Entry-Level", ["Assistente", "Associado", "Junior"]),
    ("Technical", ["Designer", "Arquiteto", "Engenheiro"]),
]


def job_category(job) -> Column:
    j = _col(job)
    expr = F.when(j.isNull(), F.lit("Unknown"))
    for label, words in JOB_CATEGORIES:
        cond = None
        for w in words:
            c = j.contains(w)
            cond = c if cond is None else (cond | c)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Other"))
