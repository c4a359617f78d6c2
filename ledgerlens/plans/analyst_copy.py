"""A copy of the bank without personal data, for analysts and dashboard builders.

Reports give the same figures on the copy as on the bank.  Names, contacts, card numbers, dates of
birth and free descriptions are gone; customers who share an e-mail address or a phone number can
still be linked by tokens, which nobody can test a guess against without the secret.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.identity import email_key, phone_key
from ledgerlens.session import job_folder
from ledgerlens.sources.bank import Bank, read_bank, read_repayments, table_path

SECRET_CONF = "spark.ledgerlens.tokenSecret"
# Descriptions that the bank's own systems write; any other may name a person.
PLAIN_DESCRIPTIONS = ["deposit", "withdrawal", "transfer in", "transfer out", "fee", "interest"]


def tokens(value: Column, secret: str) -> Column:
    """A keyed hash of ``value``, null for null.

    It runs in Python because a key written into a column expression would show in query plans and event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed_hash(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed_hash(value)


def without_names(bank: Bank, secret: str) -> dict[str, DataFrame]:
    """The bank's tables without personal data, repeated rows included."""
    no_text = F.lit(None).cast("string")
    plain = F.lower(F.trim("description")).isin(PLAIN_DESCRIPTIONS)
    customers = bank.customers.select(
        "customer_id", tokens(F.concat(F.lit("email "), email_key()), secret).alias("email_token"),
        tokens(F.concat(F.lit("phone "), phone_key()), secret).alias("phone_token"), F.year("dob").alias("birth_year"),
        "city", "state", "kyc_status", "created_at", *[no_text.alias(c) for c in ("full_name", "email", "phone")],
        F.lit(None).cast("date").alias("dob"))
    return bank.tables() | {
        "customers": customers, "branches": bank.branches.withColumn("manager_name", no_text),
        "cards": bank.cards.withColumn("masked_pan", no_text),
        "account_transactions": bank.account_transactions.withColumn("description", F.when(plain, F.col("description")))}


def analyst_copy_export(spark: SparkSession, path: str, secret: str | None = None, out_folder: str | None = None) -> DataFrame:
    """Write the copy as bank tables, with the loan repayments; the customers with their tokens.

    Without ``secret`` the session setting ``spark.ledgerlens.tokenSecret`` is used, else a random one that is
    not kept, so that tokens link customers within this copy only.
    """
    secret = secret or spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    out = out_folder or job_folder(spark, "analyst_copy", hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12])
    copies = without_names(read_bank(spark, path), secret) | {"loan_repayments": read_repayments(spark, path)}
    for table, rows in copies.items():
        rows.write.mode("overwrite").parquet(table_path(out, table))
    return spark.read.parquet(table_path(out, "customers")).drop("full_name", "email", "phone", "dob")
