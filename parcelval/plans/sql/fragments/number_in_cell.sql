CASE WHEN regexp_full_match(cell, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
      AND isfinite(TRY_CAST(cell AS DOUBLE))
     THEN TRY_CAST(cell AS DOUBLE) END
