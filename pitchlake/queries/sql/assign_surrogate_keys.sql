SELECT dim_name, src_uid, first_delivery, dim_key AS stored_key
FROM supplied FULL JOIN stored_keys USING (dim_name, src_uid)
