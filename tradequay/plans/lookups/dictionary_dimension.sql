SELECT id AS dict_cd,
       code AS dict_type_cd,
       name AS dict_label,
       try_cast(attrs AS JSON) ->> 'dict_value' AS dict_val,
       if(lower(try_cast(attrs AS JSON) ->> 'is_default') IN ('1', 'true', 'y', 'yes'), 1, 0)::BIGINT AS is_dflt,
       if(regexp_full_match(status, '-?[0-9]{1,18}'), status, '-1')::BIGINT AS dict_stat
FROM ref_rows
WHERE kind = 'dict_entry'
