"""Nine synthetic raw records that exercise every cleaning rule, with hand-computed results."""

from tests.builders import report

NAME_VARIANTS_REPORT = report(
    "100",
    drugs=[
        {
            "medicinalproduct": "XYREM",
            "drugindication": "Narcolepsy",
            "openfda": {
                "generic_name": ["GEN-A", "GEN-Z"],
                "manufacturer_name": ["Maker-2"],
            },
        },
        {
            "medicinalproduct": "xyrem. 500MG",
            "drugindication": "Cataplexy",
            "openfda": {"generic_name": ["GEN-B"], "manufacturer_name": ["Maker-1"]},
        },
        "ASPIRIN",
    ],
    terms=["Nausea", "Headache"],
    patient={"patientonsetage": "34", "patientsex": "2"},
    primarysourcecountry="US",
)
DUPLICATED_REPORT = report(
    "99",
    drugs=["WAKIX", {"medicinalproduct": "Xywav", "openfda": {"generic_name": []}}],
    terms=["Insomnia"],
    patient={"patientonsetage": "44.5", "patientsex": "1"},
    receivedate="20210301",
    primarysourcecountry="FR",
    serious="2",
)
INVALID_VALUES_REPORT = report(
    "101",
    drugs=[".Sunosi."],
    terms=["Anxiety", None],
    patient={"patientonsetage": "unk", "patientsex": "0"},
    receivedate="20210229",
    serious="3",
)
MIXED_TYPES_REPORT = report(
    104,
    terms=["Headache"],
    patient={
        "patientonsetage": 61,
        "drug": [None, "junk", {"medicinalproduct": "WAKIX"}],
    },
    receivedate=20200601,
    serious=1,
)
EDGE_REPORTS = [
    NAME_VARIANTS_REPORT,
    DUPLICATED_REPORT,
    DUPLICATED_REPORT,
    INVALID_VALUES_REPORT,
    report("102", drugs=[" XYREM", "XYREM,", "SODIUM OXYBATE (XYREM)", {}]),
    report("103", drugs=["XYWAV"], terms=[]),
    report(None),
    MIXED_TYPES_REPORT,
    report("105", patient={"drug": {"medicinalproduct": "XYREM"}}),
]
