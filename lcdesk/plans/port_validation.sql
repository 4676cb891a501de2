-- Per port request: the first pair must be five characters each; the second pair only when complete.
SELECT request_seq, doc_no, pol, pod,
       coalesce(length(pol) = 5 AND length(pod) = 5, false) AS accepted,
       CASE WHEN coalesce(length(pol) = 5 AND length(pod) = 5 AND length(pol2) = 5 AND length(pod2) = 5, false)
            THEN pol2 END AS pol2_used,
       CASE WHEN coalesce(length(pol) = 5 AND length(pod) = 5 AND length(pol2) = 5 AND length(pod2) = 5, false)
            THEN pod2 END AS pod2_used,
       CASE WHEN NOT coalesce(length(pol) = 5 AND length(pod) = 5, false) THEN 'FIRST_PAIR_INVALID' END AS reason
FROM port_requests
