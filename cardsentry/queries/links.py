"""Link analysis of client-to-client and card-to-terminal relationships."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics import links
from cardsentry.queries import sql_terms as terms
from cardsentry.queries.dataset import LOADED_THROUGH, Dataset
from cardsentry.schemas import DIM_CLIENTS, FACT_BLACKLIST

_LINKS_CTE = """
papers as (
    select client_id, 'passport' as kind, passport_num as value from dim_clients
    union
    select client_id, 'phone', nullif(phone, '+0 000 000 00 00') from dim_clients
),
links as (
    select distinct one.client_id, other.client_id as neighbour
    from papers one join papers other using (kind, value)
    where trim(value, ' ') <> '' and one.client_id <> other.client_id
)"""


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components by shared passport and phone numbers.

    A large group suggests one person with many IDs or a fraud ring. Blank values and the
    placeholder phone number create no edges. The group ID is the smallest client ID in the group.
    """
    return links.identity_groups(Dataset(spark, data_dir).read(DIM_CLIENTS))


CLIENT_IDENTITY_GROUPS_SQL = f"""
with recursive {_LINKS_CTE},
reached(origin, client_id) as (
    select client_id, client_id from dim_clients where client_id is not null
    union
    select origin, neighbour from reached join links using (client_id)
)
select origin as client_id, min(reached.client_id) as group_id, count(*) as group_size
from reached group by origin
"""


def blacklist_link_distance(
    spark: SparkSession, data_dir: str, as_of_date: date = LOADED_THROUGH
) -> DataFrame:
    """Compute the number of hops from each client to the nearest blacklisted client.

    Edges are shared passport or phone numbers. A shorter distance means a higher review priority.
    Clients with no path to a blacklisted client are omitted.
    """
    data = Dataset(spark, data_dir)
    return links.distance_to_blacklisted(
        data.read(DIM_CLIENTS), data.read(FACT_BLACKLIST), as_of_date
    )


BLACKLIST_LINK_DISTANCE_SQL = f"""
with recursive {_LINKS_CTE},
walks(client_id, distance, nearest_barred) as (
    select client_id, 0, client_id from dim_clients k
    where client_id is not null and {terms.is_blacklisted(terms.REPORT_DT, passport="k.passport_num")}
    union
    select neighbour, distance + 1, nearest_barred from walks join links using (client_id)
    where distance < (select count(distinct client_id) from links)
)
from walks qualify row_number() over (partition by client_id order by distance, nearest_barred) = 1
"""


def client_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client pairs with the same date of birth and names within an edit distance of two.

    A blacklisted person could evade the fraud rules by registering again with another passport.
    """
    return links.fuzzy_name_matches(Dataset(spark, data_dir).read(DIM_CLIENTS))


def terminal_risk_propagation(
    spark: SparkSession, data_dir: str, as_of_date: date = LOADED_THROUGH
) -> DataFrame:
    """Score each terminal by its proximity to blacklisted cardholders in the card-terminal graph.

    Risk propagates between cards and terminals for ten iterations, so a terminal can score high
    even if no blacklisted holder's card was used there.
    """
    data = Dataset(spark, data_dir)
    return links.terminal_risk(data.fact(), data.holders(), as_of_date)


_RISK_ITERATIONS_CTE = ",".join(f"""
terminals_{iteration} as materialized (
    select terminal, count(*) as cards, sum(base)::bigint as barred_cards, avg(score) as risk
    from edges join cards_{iteration - 1} using (card_num) group by terminal
),
cards_{iteration} as materialized (
    select card_num, 0.15 * base + 0.85 * avg(risk) as score
    from edges join terminals_{iteration} using (terminal) group by card_num, base
)""" for iteration in range(1, 11))
TERMINAL_RISK_PROPAGATION_SQL = f"""
with {terms.FACT_CTE}, {terms.chains()},
barred as (select card_num from chains where {terms.is_blacklisted(terms.REPORT_DT)}),
edges as materialized (
    select distinct card_num, terminal,
        exists (from barred b where b.card_num = fact.card_num)::int as base
    from fact where card_num is not null and terminal is not null
),
cards_0 as (select distinct card_num, base as score from edges),
{_RISK_ITERATIONS_CTE}
from terminals_10
"""
