-- uses: process_full
SELECT job_id,
    CASE WHEN ':' || qualification || ':' LIKE '%:Higher Degree:%' THEN 'Higher Degree'
         WHEN ':' || qualification || ':' LIKE '%:Certificate:%' THEN 'Certificate'
         ELSE 'No Degree' END AS qualification_class,
    if(per_annum BETWEEN 50000 AND 500000, 'Salary Mentioned', 'Salary Not Mentioned') AS disclosure
FROM process_full
