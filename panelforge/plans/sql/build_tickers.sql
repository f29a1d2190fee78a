-- Every distinct cid with every distinct xcat of the registry.
SELECT c.cid, x.xcat, c.cid || '_' || x.xcat AS ticker
FROM (SELECT DISTINCT cid FROM registry WHERE cid IS NOT NULL) c,
     (SELECT DISTINCT xcat FROM registry WHERE xcat IS NOT NULL) x
