"""Small hand-written inputs with the edge cases the reports must get right.

All rows are made up for the tests; the values have no medical meaning.
"""

from __future__ import annotations

import os
import tempfile

# Ten "Alpha" rows (the top disease) around every age-band edge, two each of "Beta" and "Gamma"
# (a tie), a lower-case "yes", an empty income level, a fractional comorbidity and an
# unreadable BMI.
PATIENTS_CSV = """patient_birth_date,patient_gender,disease_name,subgroup_id,region,income_level,smoking_status,bmi,comorbidity,country
2006-12-31,F,Alpha,S1,North,Low,Yes,30.0,1,AA
2005-01-01,M,Alpha,S1,North,Low,Yes,30.5,1,AA
1986-06-15,M,Alpha,S1,North,Low,Yes,35.5,3,AA
1985-06-15,F,Alpha,S1,South,High,No,40.0,2,BB
1966-03-03,F,Alpha,S2,South,High,Yes,31.0,0,AA
1965-03-03,M,Alpha,S2,South,Low,yes,33.0,1,AA
1946-09-09,F,Alpha,S2,North,,Yes,32.0,1.5,BB
1945-09-09,M,Alpha,S9,North,Low,Yes,n/a,2,AA
2030-01-01,F,Alpha,S1,North,Low,No,22.0,0,AA
2005-07-07,M,Alpha,S1,South,High,No,25.0,0,BB
1990-01-01,F,Gamma,S1,North,Low,Yes,38.0,2,AA
1991-01-01,M,Gamma,S2,South,High,No,21.0,0,BB
1992-01-01,F,Beta,S1,North,Low,No,24.0,0,AA
1993-01-01,M,Beta,S1,South,High,No,26.0,1,BB
"""

# Alpha's three causes (one with no patients, S3), one Beta cause, and quoted commas.
GROUPS_CSV = '''disease_name,subgroup_id,weight,cause_description,risk_factor
Alpha,S1,0.5,"first, with a comma","r1, r2"
Alpha,S2,0.25,second,r3
Alpha,S3,0.125,third,r4
Beta,S1,1.0,other disease,r5
'''


def write_csv(text: str, folder: str | None = None, name: str = "table.csv") -> str:
    folder = folder or tempfile.mkdtemp(prefix="epicohort-csv-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def replace_rows(text: str, old: str, new: str) -> str:
    """The CSV with every occurrence of ``old`` in the data rows replaced by ``new``."""
    header, *rows = text.strip("\n").split("\n")
    return "\n".join([header, *[r.replace(old, new) for r in rows]]) + "\n"
