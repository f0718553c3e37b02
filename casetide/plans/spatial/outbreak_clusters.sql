WITH RECURSIVE cells AS (
    SELECT
        ciudad_municipio AS code,
        date_trunc('week', fecha_reporte)::DATE AS monday,
        count(*) AS cases
    FROM {{clean_cases}}
    WHERE ciudad_municipio IS NOT NULL
    GROUP BY ALL
),
hot AS (
    SELECT cells.*, row_number() OVER (ORDER BY cells.monday, cells.code) AS cell
    FROM cells
    LEFT JOIN cells AS earlier ON earlier.code = cells.code AND earlier.monday = cells.monday - 7
    WHERE cells.cases >= greatest(3, 2 * earlier.cases)
),
touching AS (
    SELECT a.cell AS one, b.cell AS other
    FROM (FROM {{neighbours}} UNION SELECT code, code FROM hot)
    JOIN hot AS a ON a.code = here
    JOIN hot AS b ON b.code = there AND abs(a.monday - b.monday) <= 7
),
reach(cell, origin) AS (
    SELECT cell, cell FROM hot
    UNION
    SELECT other, origin FROM reach JOIN touching ON one = cell WHERE origin < other
)
SELECT
    code AS ciudad_municipio,
    monday AS week_start,
    cases,
    min(monday) OVER outbreak AS origin_week,
    arg_min(code, cell) OVER outbreak AS origin_code,
    count(*) OVER outbreak AS outbreak_cells,
    (sum(cases) OVER outbreak)::BIGINT AS outbreak_cases
FROM hot JOIN (SELECT cell, min(origin) AS origin FROM reach GROUP BY cell) USING (cell)
WINDOW outbreak AS (PARTITION BY origin)
