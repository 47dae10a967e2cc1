-- Current-graph scores after the first round in which no score moves by 1e-6 (at most 100 rounds).
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1),
links AS (
  SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> ''
), edges AS MATERIALIZED (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM links
), vertices AS MATERIALIZED (
  SELECT title FROM snap UNION SELECT dst FROM links
),
r0 AS MATERIALIZED (SELECT title, 1.0::DOUBLE AS score FROM vertices),
r1 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r0 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r2 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r1 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r3 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r2 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r4 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r3 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r5 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r6 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r5 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r7 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r6 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r8 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r7 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r9 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r8 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r10 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r9 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r11 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r10 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r12 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r11 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r13 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r12 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r14 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r13 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r15 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r14 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r16 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r15 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r17 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r16 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r18 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r17 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r19 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r18 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r20 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r19 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r21 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r20 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r22 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r21 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r23 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r22 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r24 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r23 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r25 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r24 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r26 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r25 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r27 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r26 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r28 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r27 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r29 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r28 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r30 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r29 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r31 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r30 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r32 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r31 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r33 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r32 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r34 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r33 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r35 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r34 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r36 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r35 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r37 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r36 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r38 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r37 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r39 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r38 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r40 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r39 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r41 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r40 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r42 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r41 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r43 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r42 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r44 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r43 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r45 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r44 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r46 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r45 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r47 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r46 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r48 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r47 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r49 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r48 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r50 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r49 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r51 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r50 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r52 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r51 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r53 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r52 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r54 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r53 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r55 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r54 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r56 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r55 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r57 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r56 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r58 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r57 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r59 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r58 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r60 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r59 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r61 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r60 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r62 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r61 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r63 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r62 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r64 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r63 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r65 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r64 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r66 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r65 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r67 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r66 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r68 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r67 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r69 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r68 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r70 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r69 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r71 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r70 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r72 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r71 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r73 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r72 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r74 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r73 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r75 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r74 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r76 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r75 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r77 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r76 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r78 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r77 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r79 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r78 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r80 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r79 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r81 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r80 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r82 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r81 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r83 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r82 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r84 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r83 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r85 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r84 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r86 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r85 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r87 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r86 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r88 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r87 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r89 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r88 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r90 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r89 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r91 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r90 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r92 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r91 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r93 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r92 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r94 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r93 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r95 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r94 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r96 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r95 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r97 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r96 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r98 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r97 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r99 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r98 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r100 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r99 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
moves AS (
  SELECT 1 AS i, max(abs(a.score - b.score)) AS moved FROM r1 a JOIN r0 b USING (title)
  UNION ALL SELECT 2 AS i, max(abs(a.score - b.score)) AS moved FROM r2 a JOIN r1 b USING (title)
  UNION ALL SELECT 3 AS i, max(abs(a.score - b.score)) AS moved FROM r3 a JOIN r2 b USING (title)
  UNION ALL SELECT 4 AS i, max(abs(a.score - b.score)) AS moved FROM r4 a JOIN r3 b USING (title)
  UNION ALL SELECT 5 AS i, max(abs(a.score - b.score)) AS moved FROM r5 a JOIN r4 b USING (title)
  UNION ALL SELECT 6 AS i, max(abs(a.score - b.score)) AS moved FROM r6 a JOIN r5 b USING (title)
  UNION ALL SELECT 7 AS i, max(abs(a.score - b.score)) AS moved FROM r7 a JOIN r6 b USING (title)
  UNION ALL SELECT 8 AS i, max(abs(a.score - b.score)) AS moved FROM r8 a JOIN r7 b USING (title)
  UNION ALL SELECT 9 AS i, max(abs(a.score - b.score)) AS moved FROM r9 a JOIN r8 b USING (title)
  UNION ALL SELECT 10 AS i, max(abs(a.score - b.score)) AS moved FROM r10 a JOIN r9 b USING (title)
  UNION ALL SELECT 11 AS i, max(abs(a.score - b.score)) AS moved FROM r11 a JOIN r10 b USING (title)
  UNION ALL SELECT 12 AS i, max(abs(a.score - b.score)) AS moved FROM r12 a JOIN r11 b USING (title)
  UNION ALL SELECT 13 AS i, max(abs(a.score - b.score)) AS moved FROM r13 a JOIN r12 b USING (title)
  UNION ALL SELECT 14 AS i, max(abs(a.score - b.score)) AS moved FROM r14 a JOIN r13 b USING (title)
  UNION ALL SELECT 15 AS i, max(abs(a.score - b.score)) AS moved FROM r15 a JOIN r14 b USING (title)
  UNION ALL SELECT 16 AS i, max(abs(a.score - b.score)) AS moved FROM r16 a JOIN r15 b USING (title)
  UNION ALL SELECT 17 AS i, max(abs(a.score - b.score)) AS moved FROM r17 a JOIN r16 b USING (title)
  UNION ALL SELECT 18 AS i, max(abs(a.score - b.score)) AS moved FROM r18 a JOIN r17 b USING (title)
  UNION ALL SELECT 19 AS i, max(abs(a.score - b.score)) AS moved FROM r19 a JOIN r18 b USING (title)
  UNION ALL SELECT 20 AS i, max(abs(a.score - b.score)) AS moved FROM r20 a JOIN r19 b USING (title)
  UNION ALL SELECT 21 AS i, max(abs(a.score - b.score)) AS moved FROM r21 a JOIN r20 b USING (title)
  UNION ALL SELECT 22 AS i, max(abs(a.score - b.score)) AS moved FROM r22 a JOIN r21 b USING (title)
  UNION ALL SELECT 23 AS i, max(abs(a.score - b.score)) AS moved FROM r23 a JOIN r22 b USING (title)
  UNION ALL SELECT 24 AS i, max(abs(a.score - b.score)) AS moved FROM r24 a JOIN r23 b USING (title)
  UNION ALL SELECT 25 AS i, max(abs(a.score - b.score)) AS moved FROM r25 a JOIN r24 b USING (title)
  UNION ALL SELECT 26 AS i, max(abs(a.score - b.score)) AS moved FROM r26 a JOIN r25 b USING (title)
  UNION ALL SELECT 27 AS i, max(abs(a.score - b.score)) AS moved FROM r27 a JOIN r26 b USING (title)
  UNION ALL SELECT 28 AS i, max(abs(a.score - b.score)) AS moved FROM r28 a JOIN r27 b USING (title)
  UNION ALL SELECT 29 AS i, max(abs(a.score - b.score)) AS moved FROM r29 a JOIN r28 b USING (title)
  UNION ALL SELECT 30 AS i, max(abs(a.score - b.score)) AS moved FROM r30 a JOIN r29 b USING (title)
  UNION ALL SELECT 31 AS i, max(abs(a.score - b.score)) AS moved FROM r31 a JOIN r30 b USING (title)
  UNION ALL SELECT 32 AS i, max(abs(a.score - b.score)) AS moved FROM r32 a JOIN r31 b USING (title)
  UNION ALL SELECT 33 AS i, max(abs(a.score - b.score)) AS moved FROM r33 a JOIN r32 b USING (title)
  UNION ALL SELECT 34 AS i, max(abs(a.score - b.score)) AS moved FROM r34 a JOIN r33 b USING (title)
  UNION ALL SELECT 35 AS i, max(abs(a.score - b.score)) AS moved FROM r35 a JOIN r34 b USING (title)
  UNION ALL SELECT 36 AS i, max(abs(a.score - b.score)) AS moved FROM r36 a JOIN r35 b USING (title)
  UNION ALL SELECT 37 AS i, max(abs(a.score - b.score)) AS moved FROM r37 a JOIN r36 b USING (title)
  UNION ALL SELECT 38 AS i, max(abs(a.score - b.score)) AS moved FROM r38 a JOIN r37 b USING (title)
  UNION ALL SELECT 39 AS i, max(abs(a.score - b.score)) AS moved FROM r39 a JOIN r38 b USING (title)
  UNION ALL SELECT 40 AS i, max(abs(a.score - b.score)) AS moved FROM r40 a JOIN r39 b USING (title)
  UNION ALL SELECT 41 AS i, max(abs(a.score - b.score)) AS moved FROM r41 a JOIN r40 b USING (title)
  UNION ALL SELECT 42 AS i, max(abs(a.score - b.score)) AS moved FROM r42 a JOIN r41 b USING (title)
  UNION ALL SELECT 43 AS i, max(abs(a.score - b.score)) AS moved FROM r43 a JOIN r42 b USING (title)
  UNION ALL SELECT 44 AS i, max(abs(a.score - b.score)) AS moved FROM r44 a JOIN r43 b USING (title)
  UNION ALL SELECT 45 AS i, max(abs(a.score - b.score)) AS moved FROM r45 a JOIN r44 b USING (title)
  UNION ALL SELECT 46 AS i, max(abs(a.score - b.score)) AS moved FROM r46 a JOIN r45 b USING (title)
  UNION ALL SELECT 47 AS i, max(abs(a.score - b.score)) AS moved FROM r47 a JOIN r46 b USING (title)
  UNION ALL SELECT 48 AS i, max(abs(a.score - b.score)) AS moved FROM r48 a JOIN r47 b USING (title)
  UNION ALL SELECT 49 AS i, max(abs(a.score - b.score)) AS moved FROM r49 a JOIN r48 b USING (title)
  UNION ALL SELECT 50 AS i, max(abs(a.score - b.score)) AS moved FROM r50 a JOIN r49 b USING (title)
  UNION ALL SELECT 51 AS i, max(abs(a.score - b.score)) AS moved FROM r51 a JOIN r50 b USING (title)
  UNION ALL SELECT 52 AS i, max(abs(a.score - b.score)) AS moved FROM r52 a JOIN r51 b USING (title)
  UNION ALL SELECT 53 AS i, max(abs(a.score - b.score)) AS moved FROM r53 a JOIN r52 b USING (title)
  UNION ALL SELECT 54 AS i, max(abs(a.score - b.score)) AS moved FROM r54 a JOIN r53 b USING (title)
  UNION ALL SELECT 55 AS i, max(abs(a.score - b.score)) AS moved FROM r55 a JOIN r54 b USING (title)
  UNION ALL SELECT 56 AS i, max(abs(a.score - b.score)) AS moved FROM r56 a JOIN r55 b USING (title)
  UNION ALL SELECT 57 AS i, max(abs(a.score - b.score)) AS moved FROM r57 a JOIN r56 b USING (title)
  UNION ALL SELECT 58 AS i, max(abs(a.score - b.score)) AS moved FROM r58 a JOIN r57 b USING (title)
  UNION ALL SELECT 59 AS i, max(abs(a.score - b.score)) AS moved FROM r59 a JOIN r58 b USING (title)
  UNION ALL SELECT 60 AS i, max(abs(a.score - b.score)) AS moved FROM r60 a JOIN r59 b USING (title)
  UNION ALL SELECT 61 AS i, max(abs(a.score - b.score)) AS moved FROM r61 a JOIN r60 b USING (title)
  UNION ALL SELECT 62 AS i, max(abs(a.score - b.score)) AS moved FROM r62 a JOIN r61 b USING (title)
  UNION ALL SELECT 63 AS i, max(abs(a.score - b.score)) AS moved FROM r63 a JOIN r62 b USING (title)
  UNION ALL SELECT 64 AS i, max(abs(a.score - b.score)) AS moved FROM r64 a JOIN r63 b USING (title)
  UNION ALL SELECT 65 AS i, max(abs(a.score - b.score)) AS moved FROM r65 a JOIN r64 b USING (title)
  UNION ALL SELECT 66 AS i, max(abs(a.score - b.score)) AS moved FROM r66 a JOIN r65 b USING (title)
  UNION ALL SELECT 67 AS i, max(abs(a.score - b.score)) AS moved FROM r67 a JOIN r66 b USING (title)
  UNION ALL SELECT 68 AS i, max(abs(a.score - b.score)) AS moved FROM r68 a JOIN r67 b USING (title)
  UNION ALL SELECT 69 AS i, max(abs(a.score - b.score)) AS moved FROM r69 a JOIN r68 b USING (title)
  UNION ALL SELECT 70 AS i, max(abs(a.score - b.score)) AS moved FROM r70 a JOIN r69 b USING (title)
  UNION ALL SELECT 71 AS i, max(abs(a.score - b.score)) AS moved FROM r71 a JOIN r70 b USING (title)
  UNION ALL SELECT 72 AS i, max(abs(a.score - b.score)) AS moved FROM r72 a JOIN r71 b USING (title)
  UNION ALL SELECT 73 AS i, max(abs(a.score - b.score)) AS moved FROM r73 a JOIN r72 b USING (title)
  UNION ALL SELECT 74 AS i, max(abs(a.score - b.score)) AS moved FROM r74 a JOIN r73 b USING (title)
  UNION ALL SELECT 75 AS i, max(abs(a.score - b.score)) AS moved FROM r75 a JOIN r74 b USING (title)
  UNION ALL SELECT 76 AS i, max(abs(a.score - b.score)) AS moved FROM r76 a JOIN r75 b USING (title)
  UNION ALL SELECT 77 AS i, max(abs(a.score - b.score)) AS moved FROM r77 a JOIN r76 b USING (title)
  UNION ALL SELECT 78 AS i, max(abs(a.score - b.score)) AS moved FROM r78 a JOIN r77 b USING (title)
  UNION ALL SELECT 79 AS i, max(abs(a.score - b.score)) AS moved FROM r79 a JOIN r78 b USING (title)
  UNION ALL SELECT 80 AS i, max(abs(a.score - b.score)) AS moved FROM r80 a JOIN r79 b USING (title)
  UNION ALL SELECT 81 AS i, max(abs(a.score - b.score)) AS moved FROM r81 a JOIN r80 b USING (title)
  UNION ALL SELECT 82 AS i, max(abs(a.score - b.score)) AS moved FROM r82 a JOIN r81 b USING (title)
  UNION ALL SELECT 83 AS i, max(abs(a.score - b.score)) AS moved FROM r83 a JOIN r82 b USING (title)
  UNION ALL SELECT 84 AS i, max(abs(a.score - b.score)) AS moved FROM r84 a JOIN r83 b USING (title)
  UNION ALL SELECT 85 AS i, max(abs(a.score - b.score)) AS moved FROM r85 a JOIN r84 b USING (title)
  UNION ALL SELECT 86 AS i, max(abs(a.score - b.score)) AS moved FROM r86 a JOIN r85 b USING (title)
  UNION ALL SELECT 87 AS i, max(abs(a.score - b.score)) AS moved FROM r87 a JOIN r86 b USING (title)
  UNION ALL SELECT 88 AS i, max(abs(a.score - b.score)) AS moved FROM r88 a JOIN r87 b USING (title)
  UNION ALL SELECT 89 AS i, max(abs(a.score - b.score)) AS moved FROM r89 a JOIN r88 b USING (title)
  UNION ALL SELECT 90 AS i, max(abs(a.score - b.score)) AS moved FROM r90 a JOIN r89 b USING (title)
  UNION ALL SELECT 91 AS i, max(abs(a.score - b.score)) AS moved FROM r91 a JOIN r90 b USING (title)
  UNION ALL SELECT 92 AS i, max(abs(a.score - b.score)) AS moved FROM r92 a JOIN r91 b USING (title)
  UNION ALL SELECT 93 AS i, max(abs(a.score - b.score)) AS moved FROM r93 a JOIN r92 b USING (title)
  UNION ALL SELECT 94 AS i, max(abs(a.score - b.score)) AS moved FROM r94 a JOIN r93 b USING (title)
  UNION ALL SELECT 95 AS i, max(abs(a.score - b.score)) AS moved FROM r95 a JOIN r94 b USING (title)
  UNION ALL SELECT 96 AS i, max(abs(a.score - b.score)) AS moved FROM r96 a JOIN r95 b USING (title)
  UNION ALL SELECT 97 AS i, max(abs(a.score - b.score)) AS moved FROM r97 a JOIN r96 b USING (title)
  UNION ALL SELECT 98 AS i, max(abs(a.score - b.score)) AS moved FROM r98 a JOIN r97 b USING (title)
  UNION ALL SELECT 99 AS i, max(abs(a.score - b.score)) AS moved FROM r99 a JOIN r98 b USING (title)
  UNION ALL SELECT 100 AS i, max(abs(a.score - b.score)) AS moved FROM r100 a JOIN r99 b USING (title)
), stop AS (SELECT coalesce(min(i) FILTER (WHERE moved < 1e-6), 100) AS n FROM moves)
SELECT t.title, t.score, stop.n::INTEGER AS rounds FROM (
  SELECT 1 AS i, title, score FROM r1
  UNION ALL SELECT 2 AS i, title, score FROM r2
  UNION ALL SELECT 3 AS i, title, score FROM r3
  UNION ALL SELECT 4 AS i, title, score FROM r4
  UNION ALL SELECT 5 AS i, title, score FROM r5
  UNION ALL SELECT 6 AS i, title, score FROM r6
  UNION ALL SELECT 7 AS i, title, score FROM r7
  UNION ALL SELECT 8 AS i, title, score FROM r8
  UNION ALL SELECT 9 AS i, title, score FROM r9
  UNION ALL SELECT 10 AS i, title, score FROM r10
  UNION ALL SELECT 11 AS i, title, score FROM r11
  UNION ALL SELECT 12 AS i, title, score FROM r12
  UNION ALL SELECT 13 AS i, title, score FROM r13
  UNION ALL SELECT 14 AS i, title, score FROM r14
  UNION ALL SELECT 15 AS i, title, score FROM r15
  UNION ALL SELECT 16 AS i, title, score FROM r16
  UNION ALL SELECT 17 AS i, title, score FROM r17
  UNION ALL SELECT 18 AS i, title, score FROM r18
  UNION ALL SELECT 19 AS i, title, score FROM r19
  UNION ALL SELECT 20 AS i, title, score FROM r20
  UNION ALL SELECT 21 AS i, title, score FROM r21
  UNION ALL SELECT 22 AS i, title, score FROM r22
  UNION ALL SELECT 23 AS i, title, score FROM r23
  UNION ALL SELECT 24 AS i, title, score FROM r24
  UNION ALL SELECT 25 AS i, title, score FROM r25
  UNION ALL SELECT 26 AS i, title, score FROM r26
  UNION ALL SELECT 27 AS i, title, score FROM r27
  UNION ALL SELECT 28 AS i, title, score FROM r28
  UNION ALL SELECT 29 AS i, title, score FROM r29
  UNION ALL SELECT 30 AS i, title, score FROM r30
  UNION ALL SELECT 31 AS i, title, score FROM r31
  UNION ALL SELECT 32 AS i, title, score FROM r32
  UNION ALL SELECT 33 AS i, title, score FROM r33
  UNION ALL SELECT 34 AS i, title, score FROM r34
  UNION ALL SELECT 35 AS i, title, score FROM r35
  UNION ALL SELECT 36 AS i, title, score FROM r36
  UNION ALL SELECT 37 AS i, title, score FROM r37
  UNION ALL SELECT 38 AS i, title, score FROM r38
  UNION ALL SELECT 39 AS i, title, score FROM r39
  UNION ALL SELECT 40 AS i, title, score FROM r40
  UNION ALL SELECT 41 AS i, title, score FROM r41
  UNION ALL SELECT 42 AS i, title, score FROM r42
  UNION ALL SELECT 43 AS i, title, score FROM r43
  UNION ALL SELECT 44 AS i, title, score FROM r44
  UNION ALL SELECT 45 AS i, title, score FROM r45
  UNION ALL SELECT 46 AS i, title, score FROM r46
  UNION ALL SELECT 47 AS i, title, score FROM r47
  UNION ALL SELECT 48 AS i, title, score FROM r48
  UNION ALL SELECT 49 AS i, title, score FROM r49
  UNION ALL SELECT 50 AS i, title, score FROM r50
  UNION ALL SELECT 51 AS i, title, score FROM r51
  UNION ALL SELECT 52 AS i, title, score FROM r52
  UNION ALL SELECT 53 AS i, title, score FROM r53
  UNION ALL SELECT 54 AS i, title, score FROM r54
  UNION ALL SELECT 55 AS i, title, score FROM r55
  UNION ALL SELECT 56 AS i, title, score FROM r56
  UNION ALL SELECT 57 AS i, title, score FROM r57
  UNION ALL SELECT 58 AS i, title, score FROM r58
  UNION ALL SELECT 59 AS i, title, score FROM r59
  UNION ALL SELECT 60 AS i, title, score FROM r60
  UNION ALL SELECT 61 AS i, title, score FROM r61
  UNION ALL SELECT 62 AS i, title, score FROM r62
  UNION ALL SELECT 63 AS i, title, score FROM r63
  UNION ALL SELECT 64 AS i, title, score FROM r64
  UNION ALL SELECT 65 AS i, title, score FROM r65
  UNION ALL SELECT 66 AS i, title, score FROM r66
  UNION ALL SELECT 67 AS i, title, score FROM r67
  UNION ALL SELECT 68 AS i, title, score FROM r68
  UNION ALL SELECT 69 AS i, title, score FROM r69
  UNION ALL SELECT 70 AS i, title, score FROM r70
  UNION ALL SELECT 71 AS i, title, score FROM r71
  UNION ALL SELECT 72 AS i, title, score FROM r72
  UNION ALL SELECT 73 AS i, title, score FROM r73
  UNION ALL SELECT 74 AS i, title, score FROM r74
  UNION ALL SELECT 75 AS i, title, score FROM r75
  UNION ALL SELECT 76 AS i, title, score FROM r76
  UNION ALL SELECT 77 AS i, title, score FROM r77
  UNION ALL SELECT 78 AS i, title, score FROM r78
  UNION ALL SELECT 79 AS i, title, score FROM r79
  UNION ALL SELECT 80 AS i, title, score FROM r80
  UNION ALL SELECT 81 AS i, title, score FROM r81
  UNION ALL SELECT 82 AS i, title, score FROM r82
  UNION ALL SELECT 83 AS i, title, score FROM r83
  UNION ALL SELECT 84 AS i, title, score FROM r84
  UNION ALL SELECT 85 AS i, title, score FROM r85
  UNION ALL SELECT 86 AS i, title, score FROM r86
  UNION ALL SELECT 87 AS i, title, score FROM r87
  UNION ALL SELECT 88 AS i, title, score FROM r88
  UNION ALL SELECT 89 AS i, title, score FROM r89
  UNION ALL SELECT 90 AS i, title, score FROM r90
  UNION ALL SELECT 91 AS i, title, score FROM r91
  UNION ALL SELECT 92 AS i, title, score FROM r92
  UNION ALL SELECT 93 AS i, title, score FROM r93
  UNION ALL SELECT 94 AS i, title, score FROM r94
  UNION ALL SELECT 95 AS i, title, score FROM r95
  UNION ALL SELECT 96 AS i, title, score FROM r96
  UNION ALL SELECT 97 AS i, title, score FROM r97
  UNION ALL SELECT 98 AS i, title, score FROM r98
  UNION ALL SELECT 99 AS i, title, score FROM r99
  UNION ALL SELECT 100 AS i, title, score FROM r100
) t, stop WHERE t.i = stop.n
