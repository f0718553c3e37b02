-- Every border, once in each direction.
SELECT cod_municipio AS here, cod_vecino AS there FROM municipality_borders
UNION
SELECT cod_vecino, cod_municipio FROM municipality_borders
