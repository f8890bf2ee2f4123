"""Request-log routes and the lookup keys users typed into them.

The API answers one key per request; here every logged request of a route
becomes one row of a probe or seed table, so all of them are answered by
one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions import text as T

PROFILE = "/api/cnpj/{cnpj}"
BY_STATE = "/api/cnpj/uf/{uf}"
BY_MUNICIPALITY = "/api/cnpj/municipio/{nome}"
BY_PRIMARY = "/api/cnpj/cnae_principal/{cnae}"
BY_SECONDARY = "/api/cnpj/cnae_secundaria/{cnae}"
DIRECT_LINKS = "/api/cruzamentos/vinculos/{cnpj}"
NETWORK = "/api/cruzamentos/rede/{cnpj}"
ECONOMIC_GROUP = "/api/cruzamentos/analise/grupo_economico/{cnpj}"
SHARED_ADDRESS = "/api/cruzamentos/enderecos/compartilhados"
SHARED_EMAIL = "/api/cruzamentos/emails/compartilhados"
SHARED_PHONE = "/api/cruzamentos/telefones/compartilhados"


def probe_value(endpoint: Column, param: Column) -> Column:
    """The cleaned lookup key of a request, by route; NULL for routes that
    take no value."""
    return (F.when(endpoint.contains("{cnpj}"), T.clean_cnpj(param))
            .when(endpoint.contains("/uf/"), T.trim_ws(F.upper(param)))
            .when(endpoint.contains("/municipio/"), F.upper(param))
            .when(endpoint.contains("cnae_"), T.clean_activity(param))
            .when(endpoint == SHARED_EMAIL, F.lower(T.trim_ws(param)))
            .when(endpoint == SHARED_PHONE, T.phone_probe(param))
            .when(endpoint == SHARED_ADDRESS, param))


def takes_value(endpoint: Column) -> Column:
    return (endpoint.contains("{cnpj}") | endpoint.contains("/uf/") | endpoint.contains("/municipio/")
            | endpoint.contains("cnae_") | endpoint.isin(SHARED_EMAIL, SHARED_PHONE, SHARED_ADDRESS))


def normalize_probes(acessos: DataFrame) -> DataFrame:
    """(request_id, endpoint, probe) for every request with a typed value."""
    e, p = F.col("endpoint"), F.col("param")
    return (acessos.filter(p.isNotNull() & takes_value(e))
            .select("request_id", "endpoint", probe_value(e, p).alias("probe")))


def probes(acessos: DataFrame, endpoint: str, name: str = "probe") -> DataFrame:
    """Distinct non-NULL cleaned keys typed on one route."""
    e, p = F.col("endpoint"), F.col("param")
    return (acessos.filter((e == endpoint) & p.isNotNull())
            .select(probe_value(e, p).alias(name))
            .filter(F.col(name).isNotNull())
            .distinct())


def seeds(acessos: DataFrame, endpoint: str) -> DataFrame:
    """Distinct cleaned site ids (column `seed`) requested on a graph route."""
    return probes(acessos, endpoint, "seed")
