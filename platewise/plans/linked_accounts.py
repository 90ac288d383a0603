"""User accounts that belong together because they share e-mail addresses or phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.text import phone_digits
from platewise.operators.components import linked_groups
from platewise.sources.feeds import read_feed


def linked_accounts(app: DataFrame, profile: DataFrame) -> DataFrame:
    """Every account with the smallest one that it is linked to, directly or through others, and the size of the group.

    All contacts count that an account ever had.  The accounts of a contact are
    each linked to its smallest one, not to one another, so a contact that very
    many share costs one link an account.
    """
    mail, phone = F.lower(F.trim("email")), phone_digits("phone_number")
    rows = app.select(F.coalesce("cpf", "user_identifier").alias("cpf"), F.array(
        F.struct(F.lit("mail").alias("kind"), mail.alias("contact")), F.struct(F.lit("phone").alias("kind"), phone.alias("contact"))).alias("contacts")) \
        .unionByName(profile.select("cpf", F.array(F.struct(F.lit("phone").alias("kind"), phone.alias("contact"))).alias("contacts"))) \
        .where("cpf IS NOT NULL")
    contacts = rows.select("cpf", F.inline("contacts")).where("contact <> ''").distinct()
    smallest = contacts.groupBy("kind", "contact").agg(F.min("cpf").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = linked_groups(contacts.join(smallest, ["kind", "contact"]).select("cpf", "first"))
    members = rows.select("cpf").distinct().join(groups, F.col("cpf") == F.col("node"), "left") \
        .select("cpf", F.coalesce("group", "cpf").alias("group_id"))
    return members.join(members.groupBy("group_id").agg(F.count("*").alias("accounts")), "group_id").select("cpf", "group_id", "accounts")


def linked_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return linked_accounts(read_feed(spark, base, "app_user_changes"), read_feed(spark, base, "profile_user_changes"))


# DuckDB SQL stating the same result.
LINKED_ACCOUNTS_SQL = r"""
WITH RECURSIVE c AS (
  SELECT coalesce(cpf, user_identifier) AS cpf, 'm' || lower(trim(email)) AS contact FROM app_user_changes
  UNION SELECT coalesce(cpf, user_identifier), 'p' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM app_user_changes
  UNION SELECT cpf, 'p' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM profile_user_changes),
l AS (SELECT DISTINCT a.cpf AS a, b.cpf AS b FROM c a JOIN c b ON a.contact = b.contact AND a.cpf <> b.cpf AND length(a.contact) > 1),
r AS (SELECT DISTINCT cpf AS a, cpf AS b FROM c WHERE cpf IS NOT NULL UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b)
SELECT a AS cpf, min(b) AS group_id, count(*) AS accounts FROM r GROUP BY a"""
