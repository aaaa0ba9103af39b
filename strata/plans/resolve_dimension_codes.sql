-- With no code list supplied, no dimension row is resolved.
SELECT CAST(NULL AS VARCHAR) AS Kind, CAST(NULL AS VARCHAR) AS Code, CAST(NULL AS VARCHAR) AS DimKey WHERE false
