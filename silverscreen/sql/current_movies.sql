-- Each movie's latest bronze document; among several, the greatest, with nulls lowest.
SELECT * FROM bronze
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ingesttime DESC, title DESC NULLS LAST, overview DESC NULLS LAST, budget DESC NULLS LAST,
             revenue DESC NULLS LAST, runtime DESC NULLS LAST, price DESC NULLS LAST,
             originallanguage DESC NULLS LAST,
             [(g IS NOT NULL, g.id IS NOT NULL, g.id, g.name IS NOT NULL, g.name) FOR g IN genres] DESC NULLS LAST
) = 1
