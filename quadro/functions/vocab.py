"""Fixed vocabularies of the registry: street abbreviations, enum labels and
the ASCII folding table.

The abbreviation list and the enum labels are values that must match the
published registry conventions exactly; they are written out as data. The
folding table is generated from the Unicode database at import time.
"""

from __future__ import annotations

import unicodedata

# Street-type abbreviations and their expansion, as used by address keys.
# Each entry is "abbreviation expansion"; multi-word expansions keep their
# space and stay one token.
STREET_ABBREVIATIONS: dict[str, str] = {
    "A": "AREA", "AC": "ACESSO", "ACA": "ACAMPAMENTO", "AD": "ADRO",
    "AE": "AREA ESPECIAL", "AER": "AEROPORTO", "AL": "ALAMEDA", "AR": "AREA",
    "ART": "ARTERIA", "AT": "ALTO", "ATL": "ATALHO", "AV": "AVENIDA",
    "AVEN": "AVENIDA", "AVC": "AVENIDA CONTORNO", "BAL": "BALNEARIO", "BC": "BECO",
    "BEL": "BELVEDERE", "BL": "BLOCO", "BSQ": "BOSQUE", "BVD": "BOULEVARD",
    "BX": "BAIXA", "CAL": "CALCADA", "CAM": "CAMINHO", "CAN": "CANAL",
    "CH": "CHACARA", "CHA": "CHAPADAO", "CIR": "CIRCULAR", "CJ": "CONJUNTO",
    "CMP": "COMPLEXO VIARIO", "CND": "CONDOMINIO", "COL": "COLONIA",
    "CON": "CONDOMINIO", "COR": "CORREDOR", "CPO": "CAMPO", "CRG": "CORREGO",
    "DSC": "DESCIDA", "DSV": "DESVIO", "DT": "DISTRITO", "ENT": "ENTRADA PARTICULAR",
    "EQ": "ENTREQUADRA", "ESC": "ESCADA", "ESP": "ESPLANADA", "EST": "ESTRADA",
    "ETC": "ESTACAO", "ETD": "ESTADIO", "ETN": "ESTANCIA", "EVD": "ELEVADA",
    "FAV": "FAVELA", "FAZ": "FAZENDA", "FER": "FERROVIA", "FNT": "FONTE",
    "FRA": "FEIRA", "FTE": "FORTE", "GJA": "GRANJA", "HAB": "HABITACIONAL",
    "IA": "ILHA", "JD": "JARDIM", "LAD": "LADEIRA", "LD": "LADEIRA",
    "LG": "LAGO", "LGA": "LAGO", "LGO": "LARGO", "LOT": "LOTEAMENTO",
    "LRG": "LARGO", "MNA": "MARINA", "MOD": "MODULO", "MRO": "MORRO",
    "MTE": "MONTE", "NUC": "NUCLEO", "OTR": "OUTROS", "PAR": "PARALELA",
    "PAS": "PASSARELA", "PAT": "PATIO", "PC": "PRACA", "PCA": "PRACA",
    "PDA": "PARADA", "PDO": "PARADOURO", "PNT": "PONTA", "PQ": "PARQUE",
    "PR": "PRAIA", "PRL": "PROLONGAMENTO", "PRQ": "PARQUE", "PSA": "PASSARELA",
    "PSG": "PASSAGEM", "PTE": "PONTE", "PTO": "PATIO", "Q": "QUADRA",
    "QD": "QUADRA", "QTA": "QUINTAS", "R": "RUA", "RAM": "RAMAL",
    "RDV": "RODOVIA", "REC": "RECANTO", "RER": "RETIRO", "RES": "RESIDENCIAL",
    "RET": "RETA", "RMP": "RAMPA", "ROD": "RODOVIA", "ROT": "ROTULA",
    "RTN": "RETORNO", "RTT": "ROTATORIA", "SIT": "SITIO", "SRV": "SERVIDAO",
    "ST": "SETOR", "SUB": "SUBIDA", "TCH": "TRINCHEIRA", "TER": "TERMINAL",
    "TR": "TRAVESSA", "TRV": "TREVO", "TV": "TRAVESSA", "UNI": "UNIDADE",
    "V": "VIA", "VAL": "VALE", "VD": "VIADUTO", "VER": "VEREDA",
    "VEV": "VIELA", "VEX": "VIAEXPRESSA", "VIA": "VIA", "VL": "VILA",
    "VLA": "VIELA", "VLE": "VALE", "VRT": "VARIANTE",
}

# Registry enum labels, printed as "<code> - <text>".
COMPANY_SIZE = {"00": "NÃO INFORMADO", "01": "MICRO EMPRESA",
                "03": "EMPRESA DE PEQUENO PORTE", "05": "DEMAIS"}
HQ_FLAG = {"1": "MATRIZ", "2": "FILIAL"}
REGISTRY_STATUS = {"01": "NULA", "02": "ATIVA", "03": "SUSPENSA",
                   "04": "INAPTA", "08": "BAIXADA"}
PARTNER_TYPE = {"1": "PESSOA JURÍDICA", "2": "PESSOA FÍSICA", "3": "ESTRANGEIRO"}
AGE_BAND = {"0": "Não se aplica", "1": "0 a 12 anos", "2": "13 a 20 anos",
            "3": "21 a 30 anos", "4": "31 a 40 anos", "5": "41 a 50 anos",
            "6": "51 a 60 anos", "7": "Acima de 60 anos", "8": "71 a 80 anos",
            "9": "Acima de 80 anos"}

# API plan labels (no code prefix).
PLAN_LABELS = {0: "Gratuito", 1: "Pago", 2: "Ilimitado"}

# Graph node prefixes and the entity type each one names.
NODE_TYPES = {"PJ_": "Pessoa Jurídica", "PF_": "Pessoa Física",
              "PE_": "Pessoa Estrangeira", "EN_": "endereco",
              "TE_": "telefone", "EM_": "email"}

# Sentinel for "no legal representative" in partner rows.
NO_REPRESENTATIVE = "***000000**"

# Officer roles that make a partner company a corporate partner.
CORPORATE_ROLES = ("Sócio", "Administrador", "Diretor", "Presidente")

# Postal providers in priority order.
POSTAL_PROVIDERS = ("viacep", "awesomeapi", "brasilapi")


def _ascii_nfkd(ch: str) -> str:
    return "".join(x for x in unicodedata.normalize("NFKD", ch) if 32 <= ord(x) <= 126)


def _build_fold_tables():
    """Per-character NFKD folding, split into what `translate` can express
    (one output character or none) and the few characters that expand to
    several ASCII characters. NFKD only decomposes, so folding a string is
    the concatenation of its folded characters once the non-ASCII rest is
    dropped."""
    src, dst, multi = [], [], []
    ranges = [(0x80, 0xD800), (0xE000, 0x110000)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            folded = _ascii_nfkd(ch)
            if len(folded) == 1:
                src.append(ch)
                dst.append(folded)
            elif len(folded) > 1:
                multi.append((ch, folded))
    return "".join(src), "".join(dst), tuple(multi)


FOLD_SOURCE, FOLD_TARGET, FOLD_EXPANSIONS = _build_fold_tables()
