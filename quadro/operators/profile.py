"""Code labels, partner rosters and nested company profiles.

Lookups against the code tables are broadcast left joins reduced to one
row per code, so they never multiply rows. Companies and tax regimes are
reduced to one row per root (the smallest row, deterministically) before
they are joined to sites.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.functions import vocab
from quadro.operators.ownership import attach_headquarters
from quadro.sources.files import write_table
from quadro.sources.tables import Registry


def code_label(code: Column, descricao: Column) -> Column:
    """NULL or '' gives NULL; a hit gives 'code - description'; a miss the code."""
    return (F.when(code.isNull() | (code == ""), F.lit(None).cast("string"))
            .when(descricao.isNotNull(), F.concat(code, F.lit(" - "), descricao))
            .otherwise(code))


def label_codes(df: DataFrame, reg: Registry, columns: dict[str, str]) -> DataFrame:
    """Replace each column by its label from the named code table
    ({column: tabela})."""
    out = df
    for i, (col, tabela) in enumerate(columns.items()):
        lk = reg.lookup(tabela).select(F.col("codigo").alias(f"_c{i}"), F.col("descricao").alias(f"_d{i}"))
        out = (out.join(lk, out[col] == lk[f"_c{i}"], "left")
               .withColumn(col, code_label(F.col(col), F.col(f"_d{i}")))
               .drop(f"_c{i}", f"_d{i}"))
    return out


def label_map(reg: Registry, tabela: str) -> Column:
    """A code table as one constant map: the first two characters of a code
    give a map from codes to labels, so that few are looked through."""
    labels: dict[str, dict[str, str]] = {}
    for code, description in reg.lookup(tabela).filter("codigo IS NOT NULL AND descricao IS NOT NULL").collect():
        labels.setdefault(code[:2], {})[code] = f"{code} - {description}"
    return F.from_json(F.lit(json.dumps(labels)), "map<string, map<string, string>>")


def label_code_list(df: DataFrame, reg: Registry, col: str = "cnae_fiscal_secundaria") -> DataFrame:
    """Replace a comma list of activity codes by an ordered array of labels.

    The list is split, trimmed and blanks dropped; a list without codes gives
    []. The activity table, a fixed dictionary, is part of the expression, so
    no row moves."""
    codes = F.filter(F.transform(F.split(col, ","), T.trim_ws), lambda x: x != "")
    labels = label_map(reg, "cnae")

    def label(code: Column) -> Column:
        return F.coalesce(F.try_element_at(F.try_element_at(labels, F.substring(code, 1, 2)), code), code)

    return df.withColumn(col, F.coalesce(F.transform(codes, label), F.array().cast("array<string>")))


def one_per_root(df: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """One row per key: the smallest row by its other columns."""
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.min(F.struct(*others)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in others]))


PARTNER_FIELDS = ["cnpj", "identificador_de_socio", "nome_socio", "cnpj_cpf_socio", "qualificacao_socio",
                  "data_entrada_sociedade", "pais", "representante_legal", "nome_representante",
                  "qualificacao_representante_legal", "faixa_etaria"]


def partner_roster(reg: Registry) -> DataFrame:
    """Partners of head-office sites with masked ids and readable labels."""
    p = attach_headquarters(reg).filter(F.col("cnpj").isNotNull())
    p = label_codes(p, reg, {"qualificacao_socio": "qualificacao_socio", "pais": "pais",
                             "qualificacao_representante_legal": "qualificacao_socio"})
    return p.select(
        "cnpj",
        T.label_enum("identificador_de_socio", vocab.PARTNER_TYPE).alias("identificador_de_socio"),
        "nome_socio",
        T.mask_document("cnpj_cpf_socio").alias("cnpj_cpf_socio"),
        "qualificacao_socio", "data_entrada_sociedade", "pais",
        T.mask_document("representante_legal").alias("representante_legal"),
        "nome_representante", "qualificacao_representante_legal",
        T.label_enum("faixa_etaria", vocab.AGE_BAND).alias("faixa_etaria"))


def active_companies(reg: Registry) -> DataFrame:
    """Companies joined to their active head-office rows."""
    hq = (reg.sites().filter((F.col("matriz_filial") == "1") & (F.col("situacao_cadastral") == "02"))
          .select("cnpj_basico", "cnpj", "nome_fantasia", "situacao_cadastral"))
    e = reg.empresas
    return e.join(hq, "cnpj_basico").select(
        "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
        T.parse_capital("capital_social_str").alias("capital_social"), "porte_empresa",
        "ente_federativo_responsavel", "cnpj", "nome_fantasia", "situacao_cadastral")


SITE_FIELDS = ["cnpj", "cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
               "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral",
               "nome_cidade_exterior", "pais", "data_inicio_atividades", "cnae_fiscal",
               "cnae_fiscal_secundaria", "tipo_logradouro", "logradouro", "numero", "complemento",
               "bairro", "cep", "uf", "municipio", "ddd1", "telefone1", "ddd2", "telefone2",
               "ddd_fax", "fax", "correio_eletronico", "situacao_especial", "data_situacao_especial"]
COMPANY_FIELDS = ["razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social",
                  "porte_empresa", "ente_federativo_responsavel"]
TAX_FIELDS = ["opcao_simples", "data_opcao_simples", "data_exclusao_simples", "opcao_mei",
              "data_opcao_mei", "data_exclusao_mei"]


def company_profile(reg: Registry, seeds: DataFrame | None = None, repeats: bool = True) -> DataFrame:
    """(cnpj, empresa struct of 43 fields, socios array of 11-field structs)
    for every site row, or for the sites whose id is in `seeds` (column
    `seed`). An unknown id gives no row. Without `repeats` only the smallest
    row of each site counts."""
    sites = reg.sites()
    if seeds is not None:
        sites = sites.join(seeds.select(F.col("seed").alias("cnpj")).distinct(), "cnpj", "left_semi")
    if not repeats:
        sites = one_per_root(sites, "cnpj")
    companies = one_per_root(reg.empresas.select(
        "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
        T.parse_capital("capital_social_str").cast("double").alias("capital_social"),
        "porte_empresa", "ente_federativo_responsavel"))
    taxes = one_per_root(reg.simples)
    p = sites.join(companies, "cnpj_basico", "left").join(taxes, "cnpj_basico", "left")
    p = label_codes(p, reg, {"municipio": "municipio", "natureza_juridica": "natureza_juridica",
                             "motivo_situacao_cadastral": "motivo", "cnae_fiscal": "cnae",
                             "qualificacao_responsavel": "qualificacao_socio"})
    # Partners attach to one head office per root, so the roster is keyed
    # by root: it joins on the partitioning the company join already made,
    # and only the attached head office keeps the list.
    roster = (partner_roster(reg).withColumn("cnpj_basico", F.substring("cnpj", 1, 8))
              .groupBy("cnpj_basico")
              .agg(F.first("cnpj").alias("_hq"),
                   F.sort_array(F.collect_list(F.struct(*PARTNER_FIELDS))).alias("_socios")))
    if seeds is not None:
        roster = roster.join(sites.select("cnpj_basico").distinct(), "cnpj_basico", "left_semi")
    p = (p.join(roster, "cnpj_basico", "left")
         .withColumn("socios", F.when(F.col("cnpj") == F.col("_hq"), F.col("_socios")))
         .drop("_hq", "_socios"))
    p = label_code_list(p, reg)
    fields = []
    for c in SITE_FIELDS + COMPANY_FIELDS + TAX_FIELDS:
        v = F.col(c)
        if c == "porte_empresa":
            v = T.label_enum(v, vocab.COMPANY_SIZE)
        elif c == "matriz_filial":
            v = T.label_enum(v, vocab.HQ_FLAG)
        elif c == "situacao_cadastral":
            v = T.label_enum(v, vocab.REGISTRY_STATUS)
        elif c in ("opcao_simples", "opcao_mei"):
            v = T.tax_flag(v)
        elif c == "complemento":
            v = T.squeeze_spaces(v)
        elif c == "capital_social":
            v = F.coalesce(v, F.lit(0.0))
        fields.append(v.alias(c))
    return p.select("cnpj", F.struct(*fields).alias("empresa"),
                    F.coalesce(F.col("socios"), F.array().cast(
                        roster.schema["_socios"].dataType.simpleString())).alias("socios"))


def flat_profiles(profiles: DataFrame) -> DataFrame:
    """One wide row per profile: secondary activities joined by '; ',
    partners as one JSON column, and dates shown as dd/MM/yyyy."""
    e = profiles.select("empresa.*", "socios")
    cols = []
    for c in e.columns:
        if c == "cnae_fiscal_secundaria":
            cols.append(F.array_join(c, "; ").alias(c))
        elif c == "socios":
            cols.append(F.to_json(F.transform("socios", lambda s: s.withField(
                "data_entrada_sociedade", _format_present(s["data_entrada_sociedade"])))).alias(c))
        elif "data_" in c:
            cols.append(_format_present(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return e.select(*cols)


def _format_present(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), c).otherwise(T.format_date(c))


def split_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables, company fields and partner rows, with dates formatted."""
    e = profiles.select("empresa.*")
    e = e.select(*[(_format_present(F.col(c)) if "data_" in c else F.col(c)).alias(c) for c in e.columns])
    s = profiles.select(F.inline("socios"))
    s = s.select(*[(_format_present(F.col(c)) if "data_" in c else F.col(c)).alias(c) for c in s.columns])
    return e, s


def export_profile_json(profiles: DataFrame, base: str, name: str = "profile_json") -> str:
    """One nested JSON document per profile, null fields kept; returns the
    written version's path."""
    return write_table(profiles.select("empresa", "socios"), base, name, fmt="json",
                       options={"ignoreNullFields": "false"})


def export_profile_flat(profiles: DataFrame, base: str, name: str = "profile_flat", fmt: str = "parquet") -> str:
    """One wide row per profile (see `flat_profiles`); returns the path."""
    return write_table(flat_profiles(profiles), base, name, fmt=fmt)


def export_profile_split(profiles: DataFrame, base: str) -> tuple[str, str]:
    """Company and partner tables (see `split_profiles`); returns both paths."""
    companies, partners = split_profiles(profiles)
    return write_table(companies, base, "profile_companies"), write_table(partners, base, "profile_partners")
