"""Accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtide.functions.contacts import digits, plain_email, plain_name
from billtide.operators.components import components
from billtide.sources.tables import BillingTables

MIN_ID_DIGITS = 5
MIN_PHONE_DIGITS = 7


def _to_lowest(accounts: DataFrame, *key: str, where: Column | None = None) -> DataFrame:
    """A link from each account to the lowest one that shares its ``key`` (among those ``where`` holds), one row for each account."""
    lowest = (accounts if where is None else accounts.where(where)).groupBy(*key).agg(F.min("customer_id").alias("person"))
    return accounts.join(lowest, list(key)).where("customer_id != person").select("customer_id", "person")


def _alike(named: DataFrame) -> DataFrame:
    """Links between accounts that share a contact and whose names are equal or differ by one character.

    Names that differ in one place are equal without that place, and a name with one character more is the other
    name without it.  Grouping by such shortened names finds every pair without comparing the accounts of a widely shared phone
    number with each other.
    """
    short = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("short")))
    shared = named.groupBy("contact").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low != high").select("contact")
    shortened = named.join(shared, "contact").select("customer_id", "contact", F.inline(short))
    longer = (named.select("customer_id", "contact", F.col("name").alias("short"), F.lit(True).alias("whole"))
              .unionAll(shortened.select("customer_id", "contact", "short", F.lit(False))))
    return (_to_lowest(named, "contact", "name").unionAll(_to_lowest(shortened, "contact", "place", "short"))
            .unionAll(_to_lowest(longer, "contact", "short", where=F.col("whole"))))


def duplicate_customers(tables: BillingTables) -> DataFrame:
    """Groups of linked accounts: the same identity number, or alike names and a common phone number or email address.

    Links carry over, so a person's accounts needn't all share one thing.  Accounts without a link are left out.
    """
    accounts = tables.customers.select("customer_id", digits(F.col("national_id"), MIN_ID_DIGITS).alias("national_id"), plain_name(F.col("name")).alias("name"),
                                       F.concat_ws("/", "phone", "mobile").alias("phones"), plain_email(F.col("email")).alias("email"))
    numbers = F.transform(F.split("phones", "/"), lambda number: digits(number, MIN_PHONE_DIGITS))
    contacts = F.array_distinct(F.array_compact(F.concat(numbers, F.array("email"))))
    named = accounts.where("name is not null").select("customer_id", "name", F.explode(contacts).alias("contact"))
    same_id = _to_lowest(accounts.where("national_id is not null").select("customer_id", "national_id"), "national_id")
    people = components(same_id.unionAll(_alike(named)))
    sizes = people.groupBy("component").agg(F.count("*").alias("account_count"))
    return people.join(sizes, "component").select(F.col("id").alias("customer_id"), F.col("component").alias("person_id"), "account_count")


DUPLICATE_CUSTOMERS_SQL = r"""
WITH RECURSIVE accounts AS (
  SELECT customer_id, regexp_replace(national_id, '[^0-9]', '', 'g') AS nid, trim(regexp_replace(strip_accents(lower(name)), '\s+', ' ', 'g')) AS name,
         list_filter(list_transform(string_split(concat_ws('/', phone, mobile), '/'), lambda p: regexp_replace(p, '[^0-9]', '', 'g')), lambda p: length(p) >= 7)
         || CASE WHEN regexp_full_match(trim(email), '[^@]+@[^@]+') THEN [lower(trim(email))] ELSE [] END AS contacts
  FROM customers),
shared AS (SELECT DISTINCT customer_id, name, unnest(contacts) AS contact FROM accounts WHERE name != ''),
links AS (
  SELECT a.customer_id AS a, b.customer_id AS b FROM accounts a JOIN accounts b ON a.nid = b.nid AND length(a.nid) >= 5 AND a.customer_id != b.customer_id
  UNION
  SELECT a.customer_id, b.customer_id FROM shared a JOIN shared b ON a.contact = b.contact AND a.customer_id != b.customer_id AND levenshtein(a.name, b.name) <= 1),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
people AS (SELECT a AS customer_id, least(a, min(b)) AS person_id FROM reach GROUP BY a)
SELECT *, count(*) OVER (PARTITION BY person_id) AS account_count FROM people
"""
